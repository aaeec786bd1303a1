-- Top-3 by cosine similarity (unit-length vectors, zero vectors left out), with Recall@3 and exact match.
WITH d0 AS (SELECT DISTINCT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
q0 AS (SELECT DISTINCT q_id, CAST(embedding AS DOUBLE[]) AS e FROM query_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
d AS (SELECT doc_id, list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS e FROM d0
      WHERE list_sum(list_transform(e, lambda y: y * y)) > 0),
q AS (SELECT q_id, list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS e FROM q0
      WHERE list_sum(list_transform(e, lambda y: y * y)) > 0),
s AS (SELECT q.q_id, d.doc_id, list_dot_product(q.e, d.e) AS score FROM q, d WHERE q.q_id IN (SELECT q_id FROM rag_qa)),
t AS (SELECT q_id, list(doc_id ORDER BY rk) AS top3 FROM
        (SELECT q_id, doc_id, row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id) AS rk FROM s)
      WHERE rk <= 3 GROUP BY q_id),
g AS (SELECT q_id, list_sort(list_distinct(list_transform(
          list_filter(regexp_extract_all(gt_doc_ids, '\S+'), lambda x: regexp_matches(x, '^[+-]?[0-9]+$')),
          lambda x: CAST(x AS BIGINT)))) AS truth FROM rag_qa),
j AS (SELECT g.q_id, coalesce(t.top3, CAST([] AS BIGINT[])) AS top3, g.truth FROM g LEFT JOIN t USING (q_id))
SELECT q_id, top3 AS top3_doc_ids,
       CASE WHEN truth IS NOT NULL AND len(truth) > 0 THEN len(list_intersect(top3, truth)) / len(truth) END AS recall_at_3,
       CAST(CASE WHEN truth IS NOT NULL AND len(truth) > 0 THEN (list_sort(list_distinct(top3)) = truth) END AS INTEGER) AS exact_match
FROM j
