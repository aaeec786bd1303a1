-- Smoking-status fairness of each model version on logged scores with a known outcome.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id)),
g AS (SELECT model_version,
             count(*) FILTER (WHERE smoker = 0) AS n0, count(*) FILTER (WHERE smoker = 1) AS n1,
             coalesce(avg(y_pred) FILTER (WHERE smoker = 0), 0.0) AS pr0, coalesce(avg(y_pred) FILTER (WHERE smoker = 1), 0.0) AS pr1,
             coalesce(avg(y_pred) FILTER (WHERE smoker = 0 AND label = 1), 0.0) AS tpr0,
             coalesce(avg(y_pred) FILTER (WHERE smoker = 1 AND label = 1), 0.0) AS tpr1
      FROM r GROUP BY 1)
SELECT model_version, n0 AS n_smoker_0, n1 AS n_smoker_1, pr0 AS positive_rate_smoker_0, pr1 AS positive_rate_smoker_1,
       tpr0 AS tpr_smoker_0, tpr1 AS tpr_smoker_1, abs(pr1 - pr0) AS demographic_parity_diff, abs(tpr1 - tpr0) AS equal_opportunity_diff
FROM g
