SELECT user_id, item_id, min(line_no) AS first_line_no, min(ts) AS first_ts,
       row_number() OVER (ORDER BY min(line_no)) AS pair_no
FROM log_lines WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id QUALIFY pair_no <= 10000
