-- Current production table: the latest delivery per patient, NaN as NULL.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1)
SELECT patient_id, site_code, timezone('UTC', recorded_at) AS recorded_at, timezone('UTC', ingested_at) AS ingested_at, age,
       CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, systolic_bp, diastolic_bp,
       CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, prior_admissions, smoker, sex,
       CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, notes_length, readmitted_30d
FROM p
