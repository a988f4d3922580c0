-- Named subqueries that the statements in this folder and in streaming/sql build on.
WITH log_fields AS (
    SELECT line_no, value, regexp_split_to_array(trim(value, ' '), '[ \t\n\x0B\f\r]+') AS f FROM rating_lines
), log_lines AS (
    SELECT line_no, value,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(f[3] AS FLOAT) END AS rating,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS ts
    FROM log_fields
), pairs AS (
    SELECT user_id, item_id, min(ts) AS first_ts
    FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
), popularity AS (
    SELECT item_id, count(*) AS users FROM pairs GROUP BY item_id
), held_out AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY user_id) > 1
                    AND row_number() OVER (PARTITION BY user_id ORDER BY first_ts DESC NULLS LAST, item_id DESC) = 1
                   THEN 'test' ELSE 'train' END AS split
    FROM pairs
), ordered_events AS (
    SELECT *, row_number() OVER (ORDER BY ts, seq) AS event_no,
           CASE WHEN row_number() OVER (ORDER BY ts, seq) <= count(*) OVER () * 9 // 10
                THEN 'train' ELSE 'test' END AS split
    FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
), feed AS (
    SELECT DISTINCT * FROM live_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
), stored_pairs AS (
    SELECT user_id, item_id FROM pairs SEMI JOIN user_vectors USING (user_id) SEMI JOIN item_vectors USING (item_id)
), stored_items AS (
    SELECT item_id, vec, coalesce(n, 0) AS pairs, coalesce(sqrt(n) / sum(sqrt(n)) OVER (), 0) AS c
    FROM item_vectors LEFT JOIN (SELECT item_id, count(*) AS n FROM stored_pairs GROUP BY item_id) USING (item_id)
), scores AS (
    SELECT user_id, item_id, list_dot_product(u.vec, i.vec) AS score FROM user_vectors u, item_vectors i
), candidates AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
    FROM scores ANTI JOIN pairs USING (user_id, item_id)
), ranked_feed AS (
    SELECT feed.*, rank, CASE WHEN rank <= 10 THEN 1 / log2(rank + 1) ELSE 0 END AS gain
    FROM feed LEFT JOIN candidates USING (user_id, item_id)
), runs AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(final_loss) THEN final_loss END AS final_loss,
                               CASE WHEN isfinite(hr_at_k) THEN hr_at_k END AS hr_at_k,
                               CASE WHEN isfinite(ndcg_at_k) THEN ndcg_at_k END AS ndcg_at_k,
                               CASE WHEN isfinite(runtime_seconds) THEN runtime_seconds END AS runtime_seconds),
           CASE sweep WHEN 'factors' THEN factors WHEN 'alpha' THEN alpha WHEN 'w0' THEN w0
                      WHEN 'max_iter' THEN max_iter WHEN 'row_limit' THEN row_limit END AS x
    FROM trial_runs
), newest_files AS (
    SELECT study_id, file_name, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
    FROM result_files QUALIFY file_id = max(file_id) OVER (PARTITION BY study_id, file_name)
), file_lines AS (
    SELECT study_id, file_name, string_split(lines[1], ',') AS header, string_split(unnest(lines), ',') AS cells,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM newest_files
), file_cells AS (
    SELECT study_id, file_name, line_no, unnest(header) AS name, unnest(cells) AS cell,
           generate_subscripts(header, 1) AS place
    FROM file_lines WHERE len(cells) = len(header) AND cells <> header
), typed_cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM file_cells QUALIFY place = min(place) OVER (PARTITION BY study_id, file_name, line_no, name)
)
