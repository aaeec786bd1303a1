-- Parsed relevant-id lists of the labelled questions and their problems.
WITH t AS (SELECT q_id, coalesce(regexp_extract_all(gt_doc_ids, '\S+'), CAST([] AS VARCHAR[])) AS toks FROM rag_qa),
i AS (SELECT q_id, toks, list_transform(list_filter(toks, lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
                                        lambda x: CAST(x AS BIGINT)) AS ids FROM t),
u AS (SELECT DISTINCT i.q_id FROM i, unnest(i.ids) AS x(id) WHERE x.id NOT IN (SELECT doc_id FROM rag_docs))
SELECT q_id, list_sort(list_distinct(ids)) AS truth, CAST(len(toks) AS INTEGER) AS n_tokens,
       list_sort(list_filter([CASE WHEN len(ids) < len(toks) THEN 'bad_token' END,
                              CASE WHEN len(toks) = 0 THEN 'empty' END,
                              CASE WHEN q_id NOT IN (SELECT q_id FROM query_embeddings) THEN 'no_vector' END,
                              CASE WHEN len(ids) <> len(list_distinct(ids)) THEN 'repeat' END,
                              CASE WHEN q_id IN (SELECT q_id FROM u) THEN 'unknown' END], lambda x: x IS NOT NULL)) AS problems
FROM i
