-- Distinct baseline rows valid for modelling, NaN as NULL.
WITH b AS (SELECT DISTINCT * FROM patients)
SELECT patient_id, site_code, timezone('UTC', recorded_at) AS recorded_at, age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
       systolic_bp, diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, prior_admissions, smoker, sex,
       CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, notes_length, readmitted_30d
FROM b
WHERE readmitted_30d IN (0, 1) AND smoker IN (0, 1) AND sex IN (0, 1) AND age BETWEEN 0 AND 120 AND bmi > 0 AND NOT isnan(bmi)
  AND age IS NOT NULL AND bmi IS NOT NULL AND systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL
  AND prior_admissions IS NOT NULL AND notes_length IS NOT NULL
