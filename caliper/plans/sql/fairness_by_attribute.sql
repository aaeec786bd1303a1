-- Rates by sex and by smoking status (groups 0 and 1) per model version, with each attribute's gaps.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label, smoker, sex, site_code FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, lab.smoker, lab.sex, lab.site_code, CASE WHEN y_score >= 0.5 THEN 1 ELSE 0 END AS y_pred FROM s JOIN lab USING (patient_id)),
l AS (SELECT model_version, 'sex' AS attribute, sex AS grp, label, y_pred FROM r WHERE sex IN (0, 1)
      UNION ALL SELECT model_version, 'smoker', smoker, label, y_pred FROM r WHERE smoker IN (0, 1)),
grid AS (SELECT v.model_version, a.attribute, g.grp FROM (SELECT DISTINCT model_version FROM r) v,
         (VALUES ('sex'), ('smoker')) a(attribute), (VALUES (0), (1)) g(grp)),
agg AS (SELECT model_version, attribute, grp, count(*) AS n, avg(y_pred) AS pr, avg(y_pred) FILTER (WHERE label = 1) AS tpr FROM l GROUP BY ALL),
j AS (SELECT grid.model_version, grid.attribute, grid.grp, coalesce(agg.n, 0) AS n, coalesce(agg.pr, 0.0) AS positive_rate, coalesce(agg.tpr, 0.0) AS tpr
      FROM grid LEFT JOIN agg USING (model_version, attribute, grp))
SELECT model_version, attribute, CAST(grp AS INTEGER) AS grp, CAST(n AS BIGINT) AS n, positive_rate, tpr,
       max(positive_rate) OVER w - min(positive_rate) OVER w AS dp_gap, max(tpr) OVER w - min(tpr) OVER w AS eo_gap
FROM j WINDOW w AS (PARTITION BY model_version, attribute)
