SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY hr_at_k DESC, run_id) AS INTEGER) AS rank,
       run_id, factors, max_iter, reg, w0, alpha, hr_at_k, ndcg_at_k, final_loss
FROM runs WHERE sweep = 'grid' AND hr_at_k IS NOT NULL
QUALIFY rank <= 10
