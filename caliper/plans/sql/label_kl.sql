-- Bernoulli KL divergence of the production readmission rate from the baseline rate.
WITH b AS (SELECT DISTINCT * FROM patients), p AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1),
r AS (SELECT (SELECT avg(readmitted_30d) FROM b WHERE readmitted_30d IN (0, 1)) AS baseline_rate,
             (SELECT avg(readmitted_30d) FROM p WHERE readmitted_30d IN (0, 1)) AS shifted_rate),
c AS (SELECT *, least(greatest(shifted_rate, 1e-9), 1 - 1e-9) AS s, least(greatest(baseline_rate, 1e-9), 1 - 1e-9) AS bb FROM r)
SELECT baseline_rate, shifted_rate, s * ln(s / bb) + (1 - s) * ln((1 - s) / (1 - bb)) AS kl_label FROM c
