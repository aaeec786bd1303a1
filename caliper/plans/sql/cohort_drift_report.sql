-- Headline drift report: PSI of four features (hba1c filled with each side's own median), label KL and rates.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bf AS (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c FROM b),
pf AS (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c FROM p),
bl AS (UNPIVOT (SELECT age, bmi, systolic_bp, coalesce(hba1c, (SELECT median(hba1c) FROM bf)) AS hba1c FROM bf) ON age, bmi, systolic_bp, hba1c INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT age, bmi, systolic_bp, coalesce(hba1c, (SELECT median(hba1c) FROM pf)) AS hba1c FROM pf) ON age, bmi, systolic_bp, hba1c INTO NAME feature VALUE value),
fg AS (SELECT unnest(['age', 'bmi', 'systolic_bp', 'hba1c']) AS feature),
e AS (SELECT feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY ALL),
nb AS (SELECT feature, count(*) AS n FROM bl GROUP BY ALL),
np AS (SELECT feature, count(*) AS n FROM pl GROUP BY ALL),
bc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (feature) GROUP BY ALL),
pc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (feature) GROUP BY ALL),
grid AS (SELECT gr.feature, r.bin FROM fg gr JOIN e USING (feature), range(10) AS r(bin)),
sh AS (SELECT g.feature, least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps, least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
       FROM grid g JOIN nb USING (feature) JOIN np USING (feature)
       LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin LEFT JOIN pc ON pc.feature = g.feature AND pc.bin = g.bin),
psi AS (SELECT feature, sum((qs - ps) * ln(qs / ps)) AS psi FROM sh GROUP BY ALL),
rt AS (SELECT (SELECT avg(readmitted_30d) FROM b WHERE readmitted_30d IN (0, 1)) AS br, (SELECT avg(readmitted_30d) FROM p WHERE readmitted_30d IN (0, 1)) AS sr),
c AS (SELECT br, sr, least(greatest(sr, 1e-9), 1 - 1e-9) AS s, least(greatest(br, 1e-9), 1 - 1e-9) AS bb FROM rt)
SELECT (SELECT psi FROM psi WHERE feature = 'age') AS psi_age, (SELECT psi FROM psi WHERE feature = 'bmi') AS psi_bmi,
       (SELECT psi FROM psi WHERE feature = 'systolic_bp') AS psi_systolic_bp, (SELECT psi FROM psi WHERE feature = 'hba1c') AS psi_hba1c,
       s * ln(s / bb) + (1 - s) * ln((1 - s) / (1 - bb)) AS kl_label, br AS baseline_positive_rate, sr AS shifted_positive_rate
FROM c
