-- Versions compared on the patients every version scored, with each version's latest score per patient.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id)),
lt AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY patient_id, model_version ORDER BY scored_at DESC, prediction_id DESC) = 1),
cp AS (SELECT patient_id FROM lt GROUP BY patient_id HAVING count(*) = (SELECT count(DISTINCT model_version) FROM r)),
k AS (SELECT lt.* FROM lt JOIN cp USING (patient_id)),
ps AS (SELECT model_version, y_score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM k GROUP BY ALL),
run AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY y_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM ps),
auc AS (SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM run GROUP BY ALL),
c AS (SELECT model_version, count(*) AS n_patients, avg((y_score - label) * (y_score - label)) AS brier,
             count(*) FILTER (WHERE label = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND y_pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND y_pred = 0) AS fn FROM k GROUP BY ALL)
SELECT model_version, n_patients, roc_auc, brier, coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM c JOIN auc USING (model_version)
