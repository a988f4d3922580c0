SELECT (SELECT count(*) FROM rating_events) AS input_rows,
       (SELECT count(*) FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL) AS usable_rows,
       count(*) AS interactions, count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
       1 - count(*) / nullif(user_count * item_count, 0) AS sparsity,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM pairs GROUP BY user_id)) AS max_user_pairs,
       (SELECT max(users) FROM popularity) AS max_item_pairs
FROM pairs
