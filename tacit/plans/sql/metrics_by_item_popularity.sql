SELECT coalesce(CAST(pow(2, floor(log2(users))) AS BIGINT), 0) AS band, count(*) AS events,
       count(*) FILTER (rank <= 10) AS hits, hits / events AS hr_at_k, avg(gain) AS ndcg_at_k
FROM ranked_feed LEFT JOIN popularity USING (item_id)
GROUP BY band
