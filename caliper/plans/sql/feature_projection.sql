-- Every distinct baseline row: id, the ten features as doubles (NaN as NULL) and the integer label.
WITH b AS (SELECT DISTINCT * FROM patients)
SELECT patient_id, CAST(age AS DOUBLE) AS age, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CAST(systolic_bp AS DOUBLE) AS systolic_bp, CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, CASE WHEN isnan(hba1c) THEN NULL ELSE hba1c END AS hba1c, CAST(prior_admissions AS DOUBLE) AS prior_admissions, CAST(smoker AS DOUBLE) AS smoker, CAST(sex AS DOUBLE) AS sex, CASE WHEN isnan(sdoh_index) THEN NULL ELSE sdoh_index END AS sdoh_index, CAST(notes_length AS DOUBLE) AS notes_length, CAST(readmitted_30d AS INTEGER) AS label FROM b
