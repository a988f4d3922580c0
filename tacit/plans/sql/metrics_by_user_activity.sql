WITH activity AS (SELECT user_id, count(*) AS items FROM pairs GROUP BY user_id)
SELECT coalesce(CAST(pow(2, floor(log2(items))) AS BIGINT), 0) AS band, count(*) AS events,
       count(*) FILTER (rank <= 10) AS hits, hits / events AS hr_at_k, avg(gain) AS ndcg_at_k
FROM ranked_feed LEFT JOIN activity USING (user_id)
GROUP BY band
