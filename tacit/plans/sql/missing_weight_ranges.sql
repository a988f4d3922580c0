SELECT alpha, w0, count(*) AS item_count,
       w0 * min(pow(users, alpha)) / sum(pow(users, alpha)) AS weight_min,
       w0 * max(pow(users, alpha)) / sum(pow(users, alpha)) AS weight_max
FROM popularity,
     unnest(CAST([0, 0.1, 0.25, 0.4, 0.5, 0.75, 1] AS DOUBLE[])) AS alphas(alpha),
     unnest(CAST([0.25, 0.5, 1, 2, 4, 8] AS DOUBLE[])) AS totals(w0)
GROUP BY alpha, w0
