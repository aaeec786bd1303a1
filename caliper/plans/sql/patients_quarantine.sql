-- Distinct baseline rows failing validation, with their sorted reason codes.
WITH b AS (SELECT DISTINCT * FROM patients),
f AS (SELECT patient_id,
             list_sort(list_filter([
               CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'age' END,
               CASE WHEN bmi IS NULL OR isnan(bmi) OR NOT (bmi > 0) THEN 'bmi' END,
               CASE WHEN readmitted_30d IS NULL OR readmitted_30d NOT IN (0, 1) THEN 'label' END,
               CASE WHEN systolic_bp IS NULL OR diastolic_bp IS NULL OR prior_admissions IS NULL OR notes_length IS NULL THEN 'missing' END,
               CASE WHEN sex IS NULL OR sex NOT IN (0, 1) THEN 'sex' END,
               CASE WHEN smoker IS NULL OR smoker NOT IN (0, 1) THEN 'smoker' END], lambda x: x IS NOT NULL)) AS reasons
      FROM b)
SELECT patient_id, reasons FROM f WHERE len(reasons) > 0
