-- Per operation, host and day: batches and the share slower than five times the operation's median.
WITH s AS (SELECT DISTINCT * FROM latency_log),
v AS (SELECT *, batch_ms / n_queries AS ms, CAST(timezone('UTC', started_at) AS DATE) AS day
      FROM s WHERE batch_ms IS NOT NULL AND NOT isnan(batch_ms) AND batch_ms >= 0 AND n_queries > 0),
m AS (SELECT op, quantile_cont(ms, 0.5) AS med FROM v GROUP BY op)
SELECT op, host, day, count(*) AS n_batches, count(*) FILTER (WHERE ms > 5 * med) AS n_slow,
       count(*) FILTER (WHERE ms > 5 * med) / count(*) AS slow_share
FROM v JOIN m USING (op) GROUP BY op, host, day
