-- PSI of each feature per hospital site, edges from that site's own baseline values.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bl AS (UNPIVOT (SELECT site_code, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM b) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT site_code, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM p) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
sites AS (SELECT site_code FROM b INTERSECT SELECT site_code FROM p),
sg AS (SELECT site_code, feature FROM sites, (SELECT unnest(['age', 'bmi', 'systolic_bp', 'diastolic_bp', 'hba1c', 'prior_admissions', 'smoker', 'sex', 'sdoh_index', 'notes_length']) AS feature)),
e AS (SELECT site_code, feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY ALL),
nb AS (SELECT site_code, feature, count(*) AS n FROM bl GROUP BY ALL),
np AS (SELECT site_code, feature, count(*) AS n FROM pl GROUP BY ALL),
bc AS (SELECT site_code, feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (site_code, feature) GROUP BY ALL),
pc AS (SELECT site_code, feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (site_code, feature) GROUP BY ALL),
grid AS (SELECT gr.site_code, gr.feature, r.bin FROM sg gr JOIN e USING (site_code, feature), range(10) AS r(bin)),
sh AS (SELECT g.site_code, g.feature, least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps, least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
       FROM grid g JOIN nb USING (site_code, feature) JOIN np USING (site_code, feature)
       LEFT JOIN bc ON bc.site_code = g.site_code AND bc.feature = g.feature AND bc.bin = g.bin LEFT JOIN pc ON pc.site_code = g.site_code AND pc.feature = g.feature AND pc.bin = g.bin),
psi AS (SELECT site_code, feature, sum((qs - ps) * ln(qs / ps)) AS psi FROM sh GROUP BY ALL)
SELECT sg.site_code, sg.feature, psi.psi, CAST(coalesce(nb.n, 0) AS BIGINT) AS n_baseline, CAST(coalesce(np.n, 0) AS BIGINT) AS n_production
FROM sg LEFT JOIN psi USING (site_code, feature) LEFT JOIN nb USING (site_code, feature) LEFT JOIN np USING (site_code, feature)
