SELECT *, observed_loss + missing_loss + reg_loss AS loss
FROM (
    SELECT (SELECT count(*) FROM user_vectors) AS user_count, (SELECT count(*) FROM item_vectors) AS item_count,
           count(is_pair) AS pairs,
           coalesce(sum(pow(1 - score, 2)) FILTER (is_pair), 0) AS observed_loss,
           coalesce(sum(c * score * score) FILTER (is_pair IS NULL), 0) AS missing_loss,
           (SELECT 0.1 * coalesce(sum(list_dot_product(vec, vec)), 0)
            FROM (SELECT vec FROM user_vectors UNION ALL SELECT vec FROM item_vectors)) AS reg_loss
    FROM scores JOIN stored_items USING (item_id)
    LEFT JOIN (SELECT *, true AS is_pair FROM stored_pairs) USING (user_id, item_id)
)
