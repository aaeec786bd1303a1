-- Final hourly (UTC) latency per operation over the whole timing log.
WITH s AS (SELECT DISTINCT * FROM latency_log),
v AS (SELECT *, batch_ms / n_queries AS ms FROM s WHERE batch_ms IS NOT NULL AND NOT isnan(batch_ms) AND batch_ms >= 0 AND n_queries > 0)
SELECT op, time_bucket(INTERVAL '1 hour', timezone('UTC', started_at)) AS window_start, count(*) AS n_samples,
       avg(ms) AS avg_ms_per_query, quantile_cont(ms, 0.95) AS p95_ms_per_query
FROM v GROUP BY ALL
