-- Mean and interpolated 95th percentile milliseconds per query, per operation.
WITH s AS (SELECT DISTINCT * FROM latency_log),
v AS (SELECT op, batch_ms / n_queries AS ms FROM s WHERE batch_ms IS NOT NULL AND NOT isnan(batch_ms) AND batch_ms >= 0 AND n_queries > 0)
SELECT op, count(*) AS n_samples, avg(ms) AS avg_ms_per_query, quantile_cont(ms, 0.95) AS p95_ms_per_query FROM v GROUP BY op
