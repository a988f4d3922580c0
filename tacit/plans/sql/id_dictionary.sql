SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS side, user_id AS id FROM pairs UNION SELECT 'item', item_id FROM pairs)
