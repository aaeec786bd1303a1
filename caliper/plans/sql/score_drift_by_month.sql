-- PSI of each model version's monthly scores against the version's first month.
WITH s0 AS (SELECT DISTINCT prediction_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, scored_at, y_score
            FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
sm AS (SELECT model_version, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month, y_score AS value FROM s0),
fm AS (SELECT model_version, min(month) AS first FROM sm GROUP BY 1),
bl AS (SELECT model_version, value FROM sm JOIN fm USING (model_version) WHERE month = first),
pl AS (SELECT model_version, month, value FROM sm JOIN fm USING (model_version) WHERE month > first),
vg AS (SELECT DISTINCT model_version, month FROM pl),
e AS (SELECT model_version, list_transform(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda x: round(x, 9)) AS e FROM bl GROUP BY ALL),
nb AS (SELECT model_version, count(*) AS n FROM bl GROUP BY ALL),
np AS (SELECT model_version, month, count(*) AS n FROM pl GROUP BY ALL),
bc AS (SELECT model_version, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM bl JOIN e USING (model_version) GROUP BY ALL),
pc AS (SELECT model_version, month, len(list_filter(e, lambda x: x <= value)) AS bin, count(*) AS c FROM pl JOIN e USING (model_version) GROUP BY ALL),
grid AS (SELECT gr.model_version, gr.month, r.bin FROM vg gr JOIN e USING (model_version), range(10) AS r(bin)),
sh AS (SELECT g.model_version, g.month, least(greatest(coalesce(bc.c, 0) / nb.n, 1e-6), 1.0) AS ps, least(greatest(coalesce(pc.c, 0) / np.n, 1e-6), 1.0) AS qs
       FROM grid g JOIN nb USING (model_version) JOIN np USING (model_version, month)
       LEFT JOIN bc ON bc.model_version = g.model_version AND bc.bin = g.bin LEFT JOIN pc ON pc.model_version = g.model_version AND pc.month = g.month AND pc.bin = g.bin),
psi AS (SELECT model_version, month, sum((qs - ps) * ln(qs / ps)) AS psi FROM sh GROUP BY ALL)
SELECT vg.model_version, vg.month, np.n, psi.psi FROM vg JOIN np USING (model_version, month) LEFT JOIN psi USING (model_version, month)
