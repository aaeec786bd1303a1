-- Median and missing count of each feature over the train split.
WITH b AS (SELECT DISTINCT * FROM patients),
m AS (SELECT patient_id, readmitted_30d FROM b WHERE readmitted_30d IN (0, 1)),
c AS (SELECT readmitted_30d AS cls, count(*) AS nc FROM m GROUP BY 1),
t AS (SELECT sum(nc) AS n, sum(nc) - CAST(ceil(sum(nc) / 5.0) AS BIGINT) AS n_train FROM c),
q AS (SELECT cls, nc, (n_train * nc) // n AS base, (n_train * nc) % n AS rem, n_train FROM c, t),
extra AS (SELECT CASE WHEN (SELECT sum(base) FROM q) = (SELECT max(n_train) FROM q) - 1
                      THEN (SELECT cls FROM q ORDER BY rem DESC, cls DESC LIMIT 1) END AS cls),
quota AS (SELECT q.cls, q.base + CASE WHEN q.cls = extra.cls THEN 1 ELSE 0 END AS quota FROM q, extra),
r AS (SELECT patient_id, readmitted_30d,
             row_number() OVER (PARTITION BY readmitted_30d ORDER BY md5('42:' || CAST(patient_id AS VARCHAR)), patient_id) AS rk
      FROM m)
,
s AS (SELECT r.patient_id FROM r JOIN quota ON quota.cls = r.readmitted_30d WHERE rk <= quota),
tr AS (SELECT b.* FROM b JOIN s USING (patient_id)),
l AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM tr) ON age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length INTO NAME feature VALUE value),
med AS (SELECT feature, quantile_cont(value, 0.5) AS median FROM l GROUP BY feature),
cnt AS (SELECT feature, count(*) AS nn FROM l GROUP BY feature),
f AS (SELECT unnest(['age', 'bmi', 'systolic_bp', 'diastolic_bp', 'hba1c', 'prior_admissions', 'smoker', 'sex', 'sdoh_index', 'notes_length']) AS feature)
SELECT f.feature, med.median, CAST((SELECT count(*) FROM tr) - coalesce(cnt.nn, 0) AS BIGINT) AS n_missing
FROM f LEFT JOIN med USING (feature) LEFT JOIN cnt USING (feature)
