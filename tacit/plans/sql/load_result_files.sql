SELECT study_id, file_name, line_no,
       max(nullif(cell, '')) FILTER (name = 'protocol') AS protocol,
       max(try_cast(whole AS INTEGER)) FILTER (name = 'factors') AS factors,
       max(try_cast(whole AS INTEGER)) FILTER (name = 'max_iter') AS max_iter,
       max(number) FILTER (name = 'reg') AS reg,
       max(number) FILTER (name = 'w0') AS w0,
       max(number) FILTER (name = 'alpha') AS alpha,
       max(try_cast(whole AS INTEGER)) FILTER (name = 'top_k') AS top_k,
       max(number) FILTER (name = 'w_new') AS w_new,
       max(try_cast(whole AS INTEGER)) FILTER (name = 'online_iter') AS online_iter,
       max(whole) FILTER (name = 'row_limit') AS row_limit,
       max(whole) FILTER (name = 'train_interactions') AS train_interactions,
       max(whole) FILTER (name = 'test_interactions') AS test_interactions,
       max(whole) FILTER (name = 'user_count') AS user_count,
       max(whole) FILTER (name = 'item_count') AS item_count,
       max(number) FILTER (name = 'final_loss') AS final_loss,
       max(number) FILTER (name = 'hr_at_k') AS hr_at_k,
       max(number) FILTER (name = 'ndcg_at_k') AS ndcg_at_k,
       max(number) FILTER (name = 'runtime_seconds') AS runtime_seconds
FROM typed_cells WHERE suffix(file_name, '.csv')
GROUP BY study_id, file_name, line_no
