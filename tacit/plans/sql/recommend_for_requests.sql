SELECT request_id, r.user_id, k, r.user_id IN (SELECT user_id FROM user_vectors) IS TRUE AS known_user,
       coalesce(list(item_id ORDER BY rank) FILTER (item_id IS NOT NULL), []) AS item_list
FROM (SELECT DISTINCT request_id, user_id, coalesce(k, 10) AS k FROM rec_requests) r
LEFT JOIN candidates c ON c.user_id = r.user_id AND rank <= k
GROUP BY request_id, r.user_id, k
