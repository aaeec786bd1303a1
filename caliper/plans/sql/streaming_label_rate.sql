-- Final daily (UTC discharge day) readmission rate of the current intake and its KL from the baseline rate.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
br AS (SELECT least(greatest(avg(readmitted_30d), 1e-9), 1 - 1e-9) AS bb FROM b WHERE readmitted_30d IN (0, 1)),
d AS (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS n, CAST(sum(readmitted_30d) AS BIGINT) AS positives, avg(readmitted_30d) AS rate
      FROM p WHERE readmitted_30d IN (0, 1) GROUP BY 1),
c AS (SELECT *, least(greatest(rate, 1e-9), 1 - 1e-9) AS s FROM d, br)
SELECT day, n, positives, rate, s * ln(s / bb) + (1 - s) * ln((1 - s) / (1 - bb)) AS kl_label FROM c
