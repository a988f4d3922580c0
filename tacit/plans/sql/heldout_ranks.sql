SELECT event_id, user_id, item_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM user_vectors) THEN 'cold_user'
            WHEN item_id NOT IN (SELECT item_id FROM item_vectors) THEN 'cold_item'
            WHEN rank IS NULL THEN 'seen' WHEN rank <= 10 THEN 'hit' ELSE 'miss' END AS status,
       CASE WHEN rank <= 10 THEN rank END AS rank, gain
FROM ranked_feed
