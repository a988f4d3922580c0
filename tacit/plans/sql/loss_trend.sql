SELECT run_id, iteration, entry_id, CASE WHEN isfinite(loss) THEN loss END AS loss,
       CASE WHEN isnan(loss) OR isnan(previous) OR loss > previous THEN '+' ELSE '-' END AS trend
FROM (
    SELECT *, lag(loss, 1, CAST('inf' AS DOUBLE)) OVER (PARTITION BY run_id ORDER BY iteration) AS previous
    FROM (SELECT * FROM training_log QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id, iteration))
    WHERE loss IS NOT NULL
)
