SELECT * FROM (
    SELECT event_id, user_id,
           CASE WHEN json_valid(props) THEN
               CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(props ->> '$.k' AS BIGINT) END
           END AS item_id,
           value AS rating, CAST(floor(epoch(ts)) AS BIGINT) AS ts
    FROM events
)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
