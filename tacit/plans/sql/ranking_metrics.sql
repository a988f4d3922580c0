SELECT k, count(event_id) AS events, count(*) FILTER (rank <= k) AS hits, hits / greatest(events, 1) AS hr_at_k,
       coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) / greatest(events, 1) AS ndcg_at_k
FROM unnest([1, 5, 10, 20, 50, 100]) AS lengths(k) LEFT JOIN ranked_feed ON true
GROUP BY k
