SELECT o_custkey AS user_id, l_partkey AS item_id, count(*) AS lines,
       CAST(floor(epoch(min(o_orderdate))) AS BIGINT) AS first_ts
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY o_custkey, l_partkey
