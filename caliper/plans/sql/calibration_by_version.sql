-- Reliability table per model version over ten equal-width score bins.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version, y_score
      FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, CAST(least(greatest(floor(y_score * 10), 0), 9) AS INTEGER) AS bin FROM s JOIN lab USING (patient_id))
SELECT model_version, bin, count(*) AS n, avg(y_score) AS mean_score, avg(label) AS observed_rate, abs(avg(label) - avg(y_score)) AS gap
FROM r GROUP BY model_version, bin
