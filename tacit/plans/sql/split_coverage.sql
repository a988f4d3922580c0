SELECT protocol, status, count(*) AS test_rows, count(*) / sum(count(*)) OVER (PARTITION BY protocol) AS share
FROM (
    SELECT 'offline' AS protocol,
           CASE WHEN user_id NOT IN (SELECT user_id FROM held_out WHERE split = 'train') THEN 'cold_user'
                WHEN item_id NOT IN (SELECT item_id FROM held_out WHERE split = 'train') THEN 'cold_item'
                ELSE 'reachable' END AS status
    FROM held_out WHERE split = 'test'
    UNION ALL
    SELECT 'online',
           CASE WHEN event_no = min(event_no) OVER (PARTITION BY user_id) THEN 'cold_user'
                WHEN event_no = min(event_no) OVER (PARTITION BY item_id) THEN 'cold_item'
                WHEN event_no > min(event_no) OVER (PARTITION BY user_id, item_id) THEN 'repeat'
                ELSE 'reachable' END
    FROM ordered_events QUALIFY split = 'test'
)
GROUP BY protocol, status
