-- Expected calibration error per model version and calendar month (UTC) of scoring, ten score bins.
WITH p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
lab AS (SELECT patient_id, readmitted_30d AS label FROM p WHERE readmitted_30d IN (0, 1)),
s AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version,
             scored_at, y_score FROM predictions WHERE y_score IS NOT NULL AND NOT isnan(y_score)),
r AS (SELECT s.*, lab.label, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
             CAST(least(greatest(floor(y_score * 10), 0), 9) AS INTEGER) AS bin FROM s JOIN lab USING (patient_id)),
b AS (SELECT model_version, month, bin, count(*) AS n, sum(y_score) AS ss, sum(label) AS sy FROM r GROUP BY ALL)
SELECT model_version, month, CAST(sum(n) AS BIGINT) AS n, sum(abs(sy - ss)) / sum(n) AS ece FROM b GROUP BY model_version, month
