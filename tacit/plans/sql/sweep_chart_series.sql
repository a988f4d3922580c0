WITH sweep_files AS (
    SELECT study_id, file_name, sweep, protocol, x_name
    FROM (VALUES ('k', 'factors'), ('alpha', 'alpha'), ('w0', 'w0'), ('iteration', 'max_iter'),
                 ('scalability', 'row_limit')) AS sweeps(sweep, x_name)
    CROSS JOIN (VALUES ('offline'), ('online')) AS protocols(protocol)
    JOIN newest_files ON file_name = sweep || '_sweep_' || protocol || '.csv'
    QUALIFY count(*) OVER (PARTITION BY study_id, sweep) = 2
)
SELECT study_id, sweep, protocol, line_no, y.name AS metric, x.number AS x, y.number AS value
FROM sweep_files JOIN typed_cells x USING (study_id, file_name) JOIN typed_cells y USING (study_id, file_name, line_no)
WHERE x.name = x_name AND y.name IN ('hr_at_k', 'ndcg_at_k', 'final_loss', 'runtime_seconds')
  AND x.number IS NOT NULL AND y.number IS NOT NULL
