-- Similarity and full-order rank of each question's relevant documents.
WITH d AS (SELECT DISTINCT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
q AS (SELECT DISTINCT q_id, CAST(embedding AS DOUBLE[]) AS e FROM query_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384), g AS (SELECT q_id, list_sort(list_distinct(list_transform(
          list_filter(regexp_extract_all(gt_doc_ids, '\S+'), lambda x: regexp_matches(x, '^[+-]?[0-9]+$')),
          lambda x: CAST(x AS BIGINT)))) AS truth FROM rag_qa),
t AS (SELECT q_id, unnest(truth) AS doc_id FROM g),
s AS (SELECT q.q_id, d.doc_id, list_dot_product(q.e, d.e) AS score FROM q, d WHERE q.q_id IN (SELECT q_id FROM rag_qa)),
r AS (SELECT q_id, doc_id, score, row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id) AS rk FROM s)
SELECT t.q_id, t.doc_id, r.score, CAST(r.rk AS BIGINT) AS rank FROM t LEFT JOIN r USING (q_id, doc_id)
