-- Daily (UTC) ROC-AUC, Brier score and positive prediction rate per model version.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id)),
rd AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM r),
ps AS (SELECT model_version, day, y_score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM rd GROUP BY ALL),
run AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, day ORDER BY y_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM ps),
auc AS (SELECT model_version, day, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM run GROUP BY ALL),
c AS (SELECT model_version, day, count(*) AS n, avg((y_score - label) * (y_score - label)) AS brier, avg(y_pred) AS positive_rate FROM rd GROUP BY ALL)
SELECT model_version, day, n, roc_auc, brier, positive_rate FROM c JOIN auc USING (model_version, day)
