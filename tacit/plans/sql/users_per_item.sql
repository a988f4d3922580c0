SELECT item_id, count(*) AS user_count, list(user_id ORDER BY user_id) AS user_list FROM pairs GROUP BY item_id
