-- Mean Recall@k and exact-match rate for k = 1..10 over questions with a non-empty truth.
WITH d AS (SELECT DISTINCT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
q AS (SELECT DISTINCT q_id, CAST(embedding AS DOUBLE[]) AS e FROM query_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384), g AS (SELECT q_id, list_sort(list_distinct(list_transform(
          list_filter(regexp_extract_all(gt_doc_ids, '\S+'), lambda x: regexp_matches(x, '^[+-]?[0-9]+$')),
          lambda x: CAST(x AS BIGINT)))) AS truth FROM rag_qa),
s AS (SELECT q.q_id, d.doc_id, list_dot_product(q.e, d.e) AS score FROM q, d WHERE q.q_id IN (SELECT q_id FROM rag_qa)),
r AS (SELECT q_id, doc_id, row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id) AS rk FROM s),
gq AS (SELECT * FROM g WHERE truth IS NOT NULL AND len(truth) > 0),
per AS (SELECT gq.q_id, ks.k, gq.truth,
               coalesce((SELECT list(r.doc_id) FROM r WHERE r.q_id = gq.q_id AND r.rk <= ks.k), CAST([] AS BIGINT[])) AS top
        FROM gq, range(1, 11) AS ks(k))
SELECT CAST(k AS INTEGER) AS k, count(*) AS n_queries, avg(len(list_intersect(top, truth)) / len(truth)) AS recall_at_k,
       avg(CASE WHEN list_sort(list_distinct(top)) = truth THEN 1.0 ELSE 0.0 END) AS exact_match
FROM per GROUP BY k
