-- The five nearest documents of every question with a valid vector, as space-separated ids.
WITH d AS (SELECT DISTINCT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
q AS (SELECT DISTINCT q_id, CAST(embedding AS DOUBLE[]) AS e FROM query_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
s AS (SELECT q.q_id, d.doc_id, list_dot_product(q.e, d.e) AS score FROM q, d),
r AS (SELECT q_id, doc_id, row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id) AS rk FROM s)
SELECT q_id, string_agg(CAST(doc_id AS VARCHAR), ' ' ORDER BY rk) AS top5_doc_ids FROM r WHERE rk <= 5 GROUP BY q_id
