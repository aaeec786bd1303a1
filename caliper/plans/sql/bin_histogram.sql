-- Count and share of each side's values in each baseline decile bin, empty bins included.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM b) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM p) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
e AS (SELECT feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY feature),
v AS (SELECT 'baseline' AS side, feature, value FROM bl UNION ALL SELECT 'production', feature, value FROM pl),
n AS (SELECT side, feature, count(*) AS n FROM v JOIN e USING (feature) GROUP BY ALL),
c AS (SELECT side, feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM v JOIN e USING (feature) GROUP BY ALL)
SELECT n.feature, n.side, CAST(r.bin AS INTEGER) AS bin, CAST(coalesce(c.c, 0) AS BIGINT) AS n, coalesce(c.c, 0) / n.n AS share
FROM n, range(10) AS r(bin)
LEFT JOIN c ON c.side = n.side AND c.feature = n.feature AND c.bin = r.bin
