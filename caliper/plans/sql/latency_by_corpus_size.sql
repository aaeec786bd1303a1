-- Per-query latency per operation and corpus size, and microseconds per document.
WITH s AS (SELECT DISTINCT * FROM latency_log),
v AS (SELECT *, batch_ms / n_queries AS ms FROM s WHERE batch_ms IS NOT NULL AND NOT isnan(batch_ms) AND batch_ms >= 0 AND n_queries > 0)
SELECT op, n_docs, count(*) AS n_samples, avg(ms) AS avg_ms_per_query, quantile_cont(ms, 0.95) AS p95_ms_per_query,
       CASE WHEN n_docs > 0 THEN 1000 * avg(ms) / n_docs END AS us_per_doc
FROM v GROUP BY op, n_docs
