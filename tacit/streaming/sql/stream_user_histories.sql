SELECT user_id, any_value(events) AS events, count(*) - count(is_old) AS added,
       list(item_id ORDER BY item_id) AS item_list
FROM (SELECT user_id, item_id, true AS is_old FROM pairs)
FULL JOIN (SELECT DISTINCT user_id, item_id FROM feed) USING (user_id, item_id)
JOIN (SELECT user_id, count(*) AS events FROM feed GROUP BY user_id) USING (user_id)
GROUP BY user_id
