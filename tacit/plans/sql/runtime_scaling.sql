SELECT study_id, sweep, protocol, count(*) AS runs, CAST(min(x) AS BIGINT) AS x_min, CAST(max(x) AS BIGINT) AS x_max,
       regr_slope(ln(runtime_seconds), ln(x)) AS exponent
FROM runs WHERE sweep IN ('row_limit', 'factors', 'max_iter') AND x > 0 AND runtime_seconds > 0
GROUP BY study_id, sweep, protocol HAVING count(DISTINCT x) > 1
