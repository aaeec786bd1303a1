-- Final daily confusion counts and Brier score per model version over the whole prediction log.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id))
SELECT model_version, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE label = 0 AND y_pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND y_pred = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND y_pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND y_pred = 1) AS tp,
       avg((y_score - label) * (y_score - label)) AS brier
FROM r GROUP BY ALL
