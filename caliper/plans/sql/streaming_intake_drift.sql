-- Final daily PSI of four features of the current intake against the baseline edges (no filling).
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
bl AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c FROM b) ON age, bmi, systolic_bp, hba1c INTO NAME feature VALUE value),
pl AS (UNPIVOT (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c FROM p) ON age, bmi, systolic_bp, hba1c INTO NAME feature VALUE value),
dg AS (SELECT day, feature FROM (SELECT DISTINCT CAST(timezone('UTC', recorded_at) AS DATE) AS day FROM p), (SELECT unnest(['age', 'bmi', 'systolic_bp', 'hba1c']) AS feature)),
e AS (SELECT feature, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY ALL),
nb AS (SELECT feature, count(*) AS n FROM bl GROUP BY ALL),
np AS (SELECT day, feature, count(*) AS n FROM pl GROUP BY ALL),
bc AS (SELECT feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (feature) GROUP BY ALL),
pc AS (SELECT day, feature, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (feature) GROUP BY ALL),
grid AS (SELECT gr.day, gr.feature, r.bin FROM dg gr JOIN e USING (feature), range(10) AS r(bin)),
sh AS (SELECT g.day, g.feature, least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps, least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
       FROM grid g JOIN nb USING (feature) JOIN np USING (day, feature)
       LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin LEFT JOIN pc ON pc.day = g.day AND pc.feature = g.feature AND pc.bin = g.bin),
psi AS (SELECT day, feature, sum((qs - ps) * ln(qs / ps)) AS psi FROM sh GROUP BY ALL)
SELECT dg.day, dg.feature, CAST(coalesce(np.n, 0) AS BIGINT) AS n, psi.psi FROM dg LEFT JOIN np USING (day, feature) LEFT JOIN psi USING (day, feature)
