SELECT ts - (ts % 3600 + 3600) % 3600 AS hour_start, count(*) AS events,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_vectors)
                        OR item_id NOT IN (SELECT item_id FROM item_vectors)) AS cold_events,
       count(*) FILTER (rank <= 10) AS hits, hits / events AS hr_at_k, avg(gain) AS ndcg_at_k
FROM ranked_feed
GROUP BY hour_start
