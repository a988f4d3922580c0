SELECT user_id, item_id, count(*) AS lines, min(ts) AS first_ts
FROM log_lines WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
