-- Every problem of every document and question vector.
WITH dv AS (SELECT DISTINCT doc_id AS id, embedding AS e FROM doc_embeddings),
qv AS (SELECT DISTINCT q_id AS id, embedding AS e FROM query_embeddings),
dj AS (SELECT 'doc' AS kind, coalesce(di.id, dv.id) AS id, di.id IS NOT NULL AS has_id, dv.id IS NOT NULL AS has_vec, dv.e
       FROM (SELECT doc_id AS id FROM rag_docs) di FULL OUTER JOIN dv ON di.id = dv.id),
qj AS (SELECT 'query' AS kind, coalesce(qi.id, qv.id) AS id, qi.id IS NOT NULL AS has_id, qv.id IS NOT NULL AS has_vec, qv.e
       FROM (SELECT q_id AS id FROM rag_qa) qi FULL OUTER JOIN qv ON qi.id = qv.id),
a AS (SELECT *, list_bool_or(list_transform(e, lambda x: isnan(x) OR isinf(x))) AS nonfinite,
             list_bool_and(list_transform(e, lambda x: x = 0)) AS zero,
             sqrt(list_sum(list_transform(e, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
      FROM (SELECT * FROM dj UNION ALL SELECT * FROM qj)),
p AS (SELECT kind, id, list_filter([
        CASE WHEN NOT has_vec THEN 'missing' END,
        CASE WHEN NOT has_id THEN 'orphan' END,
        CASE WHEN has_vec AND e IS NULL THEN 'null' END,
        CASE WHEN e IS NOT NULL AND len(e) <> 384 THEN 'length' END,
        CASE WHEN e IS NOT NULL AND nonfinite THEN 'nonfinite' END,
        CASE WHEN e IS NOT NULL AND zero THEN 'zero' END,
        CASE WHEN e IS NOT NULL AND NOT nonfinite AND NOT zero AND abs(norm - 1.0) > 1e-3 THEN 'norm' END], lambda x: x IS NOT NULL) AS problems
      FROM a)
SELECT kind, id, unnest(problems) AS problem FROM p
