-- Observed readmission rate per site in each cohort.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
u AS (SELECT 'baseline' AS cohort, site_code, readmitted_30d FROM b UNION ALL SELECT 'production', site_code, readmitted_30d FROM p)
SELECT cohort, site_code, count(*) AS n, CAST(sum(readmitted_30d) AS BIGINT) AS positives, avg(readmitted_30d) AS rate
FROM u WHERE readmitted_30d IN (0, 1) GROUP BY cohort, site_code
