WITH measured AS (
    SELECT run_id, study_id, factors, max_iter, reg, w0, alpha, hr_at_k, final_loss, runtime_seconds
    FROM runs WHERE sweep = 'grid' AND hr_at_k IS NOT NULL AND final_loss IS NOT NULL AND runtime_seconds IS NOT NULL
)
SELECT * FROM measured a
WHERE NOT EXISTS (
    SELECT 1 FROM measured b
    WHERE b.study_id = a.study_id
      AND b.hr_at_k >= a.hr_at_k AND b.final_loss <= a.final_loss AND b.runtime_seconds <= a.runtime_seconds
      AND (b.hr_at_k > a.hr_at_k OR b.final_loss < a.final_loss OR b.runtime_seconds < a.runtime_seconds)
)
