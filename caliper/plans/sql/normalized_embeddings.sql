-- Every document and question vector scaled to unit length; zero vectors stay zero.
WITH v AS (SELECT DISTINCT 'doc' AS kind, doc_id AS id, CAST(embedding AS DOUBLE[]) AS e FROM doc_embeddings WHERE embedding IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'query', q_id, CAST(embedding AS DOUBLE[]) FROM query_embeddings WHERE embedding IS NOT NULL),
n AS (SELECT kind, id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm FROM v)
SELECT kind, id, CASE WHEN norm = 0 THEN e ELSE list_transform(e, lambda x: x / norm) END AS embedding FROM n
