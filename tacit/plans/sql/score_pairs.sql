SELECT user_id, item_id, score
FROM (SELECT DISTINCT user_id, item_id FROM live_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
LEFT JOIN scores USING (user_id, item_id)
