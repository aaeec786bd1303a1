-- Mean Recall@3 and exact-match rate over labelled questions.
WITH d AS (SELECT DISTINCT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
q AS (SELECT DISTINCT q_id, CAST(embedding AS DOUBLE[]) AS e FROM query_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 384),
s AS (SELECT q.q_id, d.doc_id, list_dot_product(q.e, d.e) AS score FROM q, d WHERE q.q_id IN (SELECT q_id FROM rag_qa)),
t AS (SELECT q_id, list(doc_id ORDER BY rk) AS top3 FROM
        (SELECT q_id, doc_id, row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id) AS rk FROM s)
      WHERE rk <= 3 GROUP BY q_id),
g AS (SELECT q_id, list_sort(list_distinct(list_transform(
          list_filter(regexp_extract_all(gt_doc_ids, '\S+'), lambda x: regexp_matches(x, '^[+-]?[0-9]+$')),
          lambda x: CAST(x AS BIGINT)))) AS truth FROM rag_qa),
j AS (SELECT g.q_id, coalesce(t.top3, CAST([] AS BIGINT[])) AS top3, g.truth FROM g LEFT JOIN t USING (q_id)),
m AS (SELECT CASE WHEN truth IS NOT NULL AND len(truth) > 0 THEN len(list_intersect(top3, truth)) / len(truth) END AS rc,
             CASE WHEN truth IS NOT NULL AND len(truth) > 0 THEN CASE WHEN list_sort(list_distinct(top3)) = truth THEN 1.0 ELSE 0.0 END END AS em
      FROM j)
SELECT avg(rc) AS recall_at_3, avg(em) AS exact_match, count(rc) AS n_queries FROM m
