WITH grid AS (
    SELECT CAST(row_number() OVER (ORDER BY factors, max_iter, w0, alpha) AS INTEGER) AS trial_no,
           factors, max_iter, CAST(0.1 AS DOUBLE) AS reg, w0, alpha
    FROM unnest([4, 8, 12, 16]) AS a(factors), unnest([3, 5]) AS b(max_iter),
         unnest(CAST([0.5, 1, 2] AS DOUBLE[])) AS c(w0), unnest(CAST([0, 0.25, 0.5, 0.75] AS DOUBLE[])) AS d(alpha)
)
SELECT * FROM (SELECT DISTINCT study_id FROM runs) CROSS JOIN grid
ANTI JOIN (SELECT * FROM runs WHERE sweep = 'grid' AND hr_at_k IS NOT NULL)
USING (study_id, factors, max_iter, reg, w0, alpha)
