SELECT item_id, coalesce(any_value(users), 0) AS users, count(rank) AS lists,
       count(*) FILTER (rank = 1) AS first_places,
       coalesce(count(rank) / nullif(sum(count(rank)) OVER (), 0), 0) AS share
FROM item_vectors LEFT JOIN popularity USING (item_id)
LEFT JOIN (SELECT * FROM candidates WHERE rank <= 10) USING (item_id)
GROUP BY item_id
