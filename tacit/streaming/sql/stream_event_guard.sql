SELECT DISTINCT event_id, user_id, item_id, ts,
       CASE WHEN event_id NOT IN (SELECT event_id FROM feed) THEN 'incomplete'
            WHEN CAST(received_ts AS HUGEINT) - ts > 3600 THEN 'late' ELSE 'accepted' END AS status
FROM live_events
