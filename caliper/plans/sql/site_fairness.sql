-- Rates per model version and site, with the spread of each rate across the version's sites.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id)),
a AS (SELECT model_version, site_code, count(*) AS n, avg(y_pred) AS positive_rate,
             coalesce(avg(y_pred) FILTER (WHERE label = 1), 0.0) AS tpr FROM r GROUP BY ALL)
SELECT model_version, site_code, n, positive_rate, tpr,
       max(positive_rate) OVER w - min(positive_rate) OVER w AS dp_gap, max(tpr) OVER w - min(tpr) OVER w AS eo_gap
FROM a WINDOW w AS (PARTITION BY model_version)
