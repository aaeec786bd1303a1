-- Every model row filled and standardised with the train split's parameters.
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
      FROM m),
parts AS (SELECT r.patient_id, CASE WHEN rk <= quota THEN 'train' ELSE 'test' END AS part FROM r JOIN quota ON quota.cls = r.readmitted_30d),
mr AS (SELECT b.*, parts.part FROM b JOIN parts USING (patient_id)),
tf AS (SELECT patient_id, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length FROM mr WHERE part = 'train'),
la AS (SELECT * FROM tf UNPIVOT INCLUDE NULLS (value FOR feature IN (age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length))),
med AS (SELECT feature, coalesce(quantile_cont(value, 0.5), 0.0) AS fill FROM la GROUP BY feature),
fv AS (SELECT la.feature, coalesce(la.value, med.fill) AS v FROM la JOIN med USING (feature)),
sc AS (SELECT feature, avg(v) AS mean, stddev_pop(v) AS std, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale FROM fv GROUP BY feature)
SELECT patient_id, part, CAST(readmitted_30d AS INTEGER) AS label,
       (coalesce(CAST(age AS DOUBLE), (SELECT fill FROM med WHERE feature = 'age')) - (SELECT mean FROM sc WHERE feature = 'age')) / (SELECT scale FROM sc WHERE feature = 'age') AS z_age,
       (coalesce(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END, (SELECT fill FROM med WHERE feature = 'bmi')) - (SELECT mean FROM sc WHERE feature = 'bmi')) / (SELECT scale FROM sc WHERE feature = 'bmi') AS z_bmi,
       (coalesce(CAST(systolic_bp AS DOUBLE), (SELECT fill FROM med WHERE feature = 'systolic_bp')) - (SELECT mean FROM sc WHERE feature = 'systolic_bp')) / (SELECT scale FROM sc WHERE feature = 'systolic_bp') AS z_systolic_bp,
       (coalesce(CAST(diastolic_bp AS DOUBLE), (SELECT fill FROM med WHERE feature = 'diastolic_bp')) - (SELECT mean FROM sc WHERE feature = 'diastolic_bp')) / (SELECT scale FROM sc WHERE feature = 'diastolic_bp') AS z_diastolic_bp,
       (coalesce(CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END, (SELECT fill FROM med WHERE feature = 'hba1c')) - (SELECT mean FROM sc WHERE feature = 'hba1c')) / (SELECT scale FROM sc WHERE feature = 'hba1c') AS z_hba1c,
       (coalesce(CAST(prior_admissions AS DOUBLE), (SELECT fill FROM med WHERE feature = 'prior_admissions')) - (SELECT mean FROM sc WHERE feature = 'prior_admissions')) / (SELECT scale FROM sc WHERE feature = 'prior_admissions') AS z_prior_admissions,
       (coalesce(CAST(smoker AS DOUBLE), (SELECT fill FROM med WHERE feature = 'smoker')) - (SELECT mean FROM sc WHERE feature = 'smoker')) / (SELECT scale FROM sc WHERE feature = 'smoker') AS z_smoker,
       (coalesce(CAST(sex AS DOUBLE), (SELECT fill FROM med WHERE feature = 'sex')) - (SELECT mean FROM sc WHERE feature = 'sex')) / (SELECT scale FROM sc WHERE feature = 'sex') AS z_sex,
       (coalesce(CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END, (SELECT fill FROM med WHERE feature = 'sdoh_index')) - (SELECT mean FROM sc WHERE feature = 'sdoh_index')) / (SELECT scale FROM sc WHERE feature = 'sdoh_index') AS z_sdoh_index,
       (coalesce(CAST(notes_length AS DOUBLE), (SELECT fill FROM med WHERE feature = 'notes_length')) - (SELECT mean FROM sc WHERE feature = 'notes_length')) / (SELECT scale FROM sc WHERE feature = 'notes_length') AS z_notes_length
FROM mr
