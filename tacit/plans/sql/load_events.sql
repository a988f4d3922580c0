SELECT line_no, user_id, item_id, rating, ts, row_number() OVER (ORDER BY ts, line_no) AS event_no
FROM log_lines WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
