WITH intake AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
     scores AS (SELECT DISTINCT * FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score) AND y_score BETWEEN 0 AND 1),
     rows AS (SELECT site_code, lower(trim(model_version)) AS model_version, y_score, readmitted_30d AS label
              FROM scores JOIN intake USING (patient_id) WHERE readmitted_30d IN (0, 1)),
     bins AS (SELECT site_code, model_version, count(*) AS n, sum(y_score) AS s, sum(label) AS y
              FROM rows GROUP BY site_code, model_version, len(list_filter([0.1::DOUBLE, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e <= y_score)))
SELECT site_code, model_version, sum(n)::BIGINT AS n, sum(s) / sum(n) AS mean_score, sum(y) / sum(n) AS readmission_rate,
       sum(abs(s - y)) / sum(n) AS ece
FROM bins GROUP BY site_code, model_version
