SELECT user_id, count(*) AS item_count, list(item_id ORDER BY item_id) AS item_list FROM pairs GROUP BY user_id
