WITH train AS (
    SELECT user_id, item_id FROM held_out WHERE split = 'train'
), lists AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rank
    FROM (SELECT DISTINCT user_id FROM train) CROSS JOIN (SELECT item_id, count(*) AS n FROM train GROUP BY item_id)
    ANTI JOIN train USING (user_id, item_id)
    QUALIFY rank <= 10
)
SELECT count(*) AS test_interactions, count(rank) AS hits, hits / greatest(test_interactions, 1) AS hr_at_k,
       coalesce(sum(1 / log2(rank + 1)), 0) / greatest(test_interactions, 1) AS ndcg_at_k
FROM held_out LEFT JOIN lists USING (user_id, item_id) WHERE split = 'test'
