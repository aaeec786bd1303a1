-- PSI of every model feature: baseline deciles, ten bins, shares clipped to [1e-6, 1].
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM b) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM p) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
e AS (SELECT feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY feature),
nb AS (SELECT feature, count(*) AS n FROM bl GROUP BY feature),
np AS (SELECT feature, count(*) AS n FROM pl GROUP BY feature),
bc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (feature) GROUP BY ALL),
pc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (feature) GROUP BY ALL),
feats AS (SELECT unnest(['age', 'bmi', 'systolic_bp', 'diastolic_bp', 'hba1c', 'prior_admissions', 'smoker', 'sex', 'sdoh_index', 'notes_length']) AS feature),
grid AS (SELECT feature, r.bin FROM e, range(10) AS r(bin)),
s AS (SELECT g.feature,
             least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps,
             least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
      FROM grid g JOIN nb USING (feature) JOIN np USING (feature)
      LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin
      LEFT JOIN pc ON pc.feature = g.feature AND pc.bin = g.bin),
psi AS (SELECT feature, sum((qs - ps) * ln(qs / ps)) AS psi FROM s GROUP BY feature)
SELECT f.feature, psi.psi, CAST(coalesce(nb.n, 0) AS BIGINT) AS n_baseline, CAST(coalesce(np.n, 0) AS BIGINT) AS n_production
FROM feats f LEFT JOIN psi USING (feature) LEFT JOIN nb USING (feature) LEFT JOIN np USING (feature)
