SELECT item_id, count(*) AS users, count(*) - count(is_old) AS new_users,
       sqrt(count(*)) / sum(sqrt(count(*))) OVER () AS c
FROM (SELECT user_id, item_id, true AS is_old FROM pairs)
FULL JOIN (SELECT DISTINCT user_id, item_id FROM feed) USING (user_id, item_id)
GROUP BY item_id
