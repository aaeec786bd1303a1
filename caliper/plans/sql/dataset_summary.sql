-- Label rates of both cohorts and the shapes of the embedding matrices.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
dv AS (SELECT DISTINCT doc_id, embedding FROM doc_embeddings WHERE embedding IS NOT NULL),
qv AS (SELECT DISTINCT q_id, embedding FROM query_embeddings WHERE embedding IS NOT NULL)
SELECT (SELECT avg(readmitted_30d) FROM b WHERE readmitted_30d IN (0, 1)) AS readmission_positive_rate,
       (SELECT avg(readmitted_30d) FROM p WHERE readmitted_30d IN (0, 1)) AS shifted_positive_rate,
       (SELECT count(*) FROM dv) AS doc_rows,
       (SELECT CAST(len(embedding) AS INTEGER) FROM dv GROUP BY len(embedding) ORDER BY count(*) DESC, len(embedding) DESC LIMIT 1) AS doc_dim,
       (SELECT count(*) FROM qv) AS query_rows,
       (SELECT CAST(len(embedding) AS INTEGER) FROM qv GROUP BY len(embedding) ORDER BY count(*) DESC, len(embedding) DESC LIMIT 1) AS query_dim
