SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, CAST(1 AS DOUBLE) AS weight
FROM pairs
