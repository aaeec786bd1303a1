-- One summary per benchmark run: most frequent operation and host, batches, mean and p95 ms per query.
WITH s AS (SELECT DISTINCT * FROM latency_log),
v AS (SELECT *, batch_ms / n_queries AS ms FROM s WHERE batch_ms IS NOT NULL AND NOT isnan(batch_ms) AND batch_ms >= 0 AND n_queries > 0),
st AS (SELECT run_id, count(*) AS n_batches, avg(ms) AS avg_ms_per_query, quantile_cont(ms, 0.95) AS p95_ms_per_query,
              timezone('UTC', min(started_at)) AS first_started_at FROM v GROUP BY run_id),
om AS (SELECT run_id, op FROM (SELECT run_id, op, count(*) AS c FROM v GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY c DESC, op) = 1),
hm AS (SELECT run_id, host FROM (SELECT run_id, host, count(*) AS c FROM v GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY c DESC, host) = 1)
SELECT run_id, op, host, n_batches, avg_ms_per_query, p95_ms_per_query, first_started_at
FROM st JOIN om USING (run_id) JOIN hm USING (run_id)
