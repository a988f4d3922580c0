SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx, pairs, c,
       sqrt(list_dot_product(vec, vec)) AS norm,
       CAST(len([entry FOR entry IN vec IF abs(entry) = 10]) AS INTEGER) AS at_limit
FROM (
    SELECT 'item' AS side, item_id AS id, pairs, c, vec FROM stored_items
    UNION ALL
    SELECT 'user', user_id, (SELECT count(*) FROM stored_pairs p WHERE p.user_id = u.user_id), NULL, vec
    FROM user_vectors u
)
