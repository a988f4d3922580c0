SELECT run_id, study_id, sweep, protocol, factors, max_iter, reg, w0, alpha, top_k, w_new, online_iter, row_limit,
       count(*) OVER trial AS attempts, finished_ts, final_loss, hr_at_k, ndcg_at_k, runtime_seconds
FROM runs
WINDOW trial AS (
    PARTITION BY study_id, sweep, protocol, factors, max_iter, reg, w0, alpha, top_k, w_new, online_iter, row_limit
)
QUALIFY row_number() OVER (trial ORDER BY finished_ts DESC, run_id DESC) = 1
