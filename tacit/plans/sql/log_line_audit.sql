SELECT status, count(*) AS lines, min(line_no) AS first_line_no,
       status IN ('ok', 'bad_rating', 'bad_ts') AS kept_offline, status = 'ok' AS kept_online
FROM (
    SELECT line_no,
           CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
                WHEN user_id IS NULL THEN 'bad_user' WHEN item_id IS NULL THEN 'bad_item'
                WHEN rating IS NULL THEN 'bad_rating' WHEN ts IS NULL THEN 'bad_ts' ELSE 'ok' END AS status
    FROM log_lines
)
GROUP BY status
