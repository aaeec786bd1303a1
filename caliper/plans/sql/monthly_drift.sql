-- PSI of each feature per production discharge month against the whole baseline, and the month's label KL.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM b) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS month, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM p) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
months AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS month FROM p),
feats AS (SELECT unnest(['age', 'bmi', 'systolic_bp', 'diastolic_bp', 'hba1c', 'prior_admissions', 'smoker', 'sex', 'sdoh_index', 'notes_length']) AS feature),
mg AS (SELECT month, feature FROM months, feats),
e AS (SELECT feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY ALL),
nb AS (SELECT feature, count(*) AS n FROM bl GROUP BY ALL),
np AS (SELECT month, feature, count(*) AS n FROM pl GROUP BY ALL),
bc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (feature) GROUP BY ALL),
pc AS (SELECT month, feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (feature) GROUP BY ALL),
grid AS (SELECT gr.month, gr.feature, r.bin FROM mg gr JOIN e USING (feature), range(10) AS r(bin)),
sh AS (SELECT g.month, g.feature, least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps, least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
       FROM grid g JOIN nb USING (feature) JOIN np USING (month, feature)
       LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin LEFT JOIN pc ON pc.month = g.month AND pc.feature = g.feature AND pc.bin = g.bin),
psi AS (SELECT month, feature, sum((qs - ps) * ln(qs / ps)) AS psi FROM sh GROUP BY ALL),
br AS (SELECT least(greatest(avg(readmitted_30d), 1e-9), 1 - 1e-9) AS bb FROM b WHERE readmitted_30d IN (0, 1)),
mr AS (SELECT CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS month, least(greatest(avg(readmitted_30d), 1e-9), 1 - 1e-9) AS ss FROM p WHERE readmitted_30d IN (0, 1) GROUP BY 1),
kl AS (SELECT month, ss * ln(ss / bb) + (1 - ss) * ln((1 - ss) / (1 - bb)) AS kl_label FROM mr, br)
SELECT mg.month, mg.feature, psi.psi, CAST(coalesce(np.n, 0) AS BIGINT) AS n_production, kl.kl_label
FROM mg LEFT JOIN psi USING (month, feature) LEFT JOIN np USING (month, feature) LEFT JOIN kl USING (month)
