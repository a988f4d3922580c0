WITH requests AS (
    SELECT DISTINCT request_id, user_id, coalesce(k, 10) AS k, requested_ts FROM rec_requests
), listed AS (
    SELECT request_id, item_id, rank FROM requests r JOIN candidates c USING (user_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM feed f WHERE f.user_id = r.user_id AND f.item_id = c.item_id AND received_ts < requested_ts
    )
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) <= k
)
SELECT request_id, user_id, coalesce(list(item_id ORDER BY rank) FILTER (item_id IS NOT NULL), []) AS item_list
FROM requests LEFT JOIN listed USING (request_id)
GROUP BY request_id, user_id
