SELECT CAST(f AS INTEGER) AS f, CAST(g AS INTEGER) AS g, coalesce(sum(c * vec[f + 1] * vec[g + 1]), 0) AS value
FROM range(12) AS fs(f) CROSS JOIN range(12) AS gs(g) LEFT JOIN stored_items ON true
GROUP BY f, g
