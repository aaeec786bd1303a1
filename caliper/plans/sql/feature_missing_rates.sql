-- Share of missing (NULL or NaN) values per column and cohort.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
u AS (SELECT 'baseline' AS cohort, site_code, recorded_at, age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length, readmitted_30d FROM b
      UNION ALL
      SELECT 'production', site_code, recorded_at, age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length, readmitted_30d FROM p),
m AS (SELECT cohort, count(*) AS n_rows,
             count(*) FILTER (WHERE site_code IS NULL) AS site_code,
             count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at,
             count(*) FILTER (WHERE age IS NULL) AS age,
             count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) AS bmi,
             count(*) FILTER (WHERE systolic_bp IS NULL) AS systolic_bp,
             count(*) FILTER (WHERE diastolic_bp IS NULL) AS diastolic_bp,
             count(*) FILTER (WHERE hba1c IS NULL OR isnan(hba1c)) AS hba1c,
             count(*) FILTER (WHERE prior_admissions IS NULL) AS prior_admissions,
             count(*) FILTER (WHERE smoker IS NULL) AS smoker,
             count(*) FILTER (WHERE sex IS NULL) AS sex,
             count(*) FILTER (WHERE sdoh_index IS NULL OR isnan(sdoh_index)) AS sdoh_index,
             count(*) FILTER (WHERE notes_length IS NULL) AS notes_length,
             count(*) FILTER (WHERE readmitted_30d IS NULL) AS readmitted_30d
      FROM u GROUP BY cohort)
SELECT cohort, "column", n_rows, CAST(n_missing AS BIGINT) AS n_missing, n_missing / n_rows AS missing_rate
FROM (UNPIVOT m ON site_code, recorded_at, age, bmi, systolic_bp, diastolic_bp, hba1c, prior_admissions, smoker, sex, sdoh_index, notes_length, readmitted_30d INTO NAME "column" VALUE n_missing)
