SELECT user_id, item_id, CAST(CASE WHEN is_fresh THEN 4 ELSE 1 END AS DOUBLE) AS weight,
       CASE WHEN is_old AND is_fresh THEN 'reweighted' WHEN is_old THEN 'kept' ELSE 'inserted' END AS change
FROM (SELECT user_id, item_id, true AS is_old FROM pairs)
FULL JOIN (SELECT DISTINCT user_id, item_id, true AS is_fresh FROM feed) USING (user_id, item_id)
