SELECT study_id, sweep, x,
       max(hr_at_k) FILTER (protocol = 'offline') AS offline_hr,
       max(ndcg_at_k) FILTER (protocol = 'offline') AS offline_ndcg,
       max(final_loss) FILTER (protocol = 'offline') AS offline_loss,
       max(hr_at_k) FILTER (protocol = 'online') AS online_hr,
       max(ndcg_at_k) FILTER (protocol = 'online') AS online_ndcg,
       max(final_loss) FILTER (protocol = 'online') AS online_loss
FROM (
    SELECT * FROM runs WHERE x IS NOT NULL AND protocol IN ('offline', 'online')
    QUALIFY row_number() OVER (PARTITION BY study_id, sweep, x, protocol ORDER BY finished_ts DESC, run_id DESC) = 1
)
GROUP BY study_id, sweep, x
