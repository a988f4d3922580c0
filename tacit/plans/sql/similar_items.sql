WITH directed AS (SELECT item_id, vec, sqrt(list_dot_product(vec, vec)) AS length FROM item_vectors WHERE length > 0)
SELECT a.item_id,
       row_number() OVER (
           PARTITION BY a.item_id ORDER BY round(list_dot_product(a.vec, b.vec) / a.length / b.length, 9) DESC, b.item_id
       )::INT AS rank,
       b.item_id AS similar_item_id,
       list_dot_product(a.vec, b.vec) / a.length / b.length AS similarity
FROM directed a JOIN directed b ON a.item_id <> b.item_id
QUALIFY rank <= 10
