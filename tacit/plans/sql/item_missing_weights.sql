SELECT item_id, users, users / sum(users) OVER () AS share, sqrt(users) / sum(sqrt(users)) OVER () AS c
FROM popularity
