-- Monthly production readmission rate and its KL divergence from the baseline rate.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
br AS (SELECT least(greatest(avg(readmitted_30d), 1e-9), 1 - 1e-9) AS bb FROM b WHERE readmitted_30d IN (0, 1)),
m AS (SELECT CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS month, count(*) AS n,
             CAST(sum(readmitted_30d) AS BIGINT) AS positives, avg(readmitted_30d) AS rate
      FROM p WHERE readmitted_30d IN (0, 1) GROUP BY 1)
SELECT month, n, positives, rate,
       least(greatest(rate, 1e-9), 1 - 1e-9) * ln(least(greatest(rate, 1e-9), 1 - 1e-9) / bb)
       + (1 - least(greatest(rate, 1e-9), 1 - 1e-9)) * ln((1 - least(greatest(rate, 1e-9), 1 - 1e-9)) / (1 - bb)) AS kl_label
FROM m, br
