WITH intake AS (SELECT * FROM patients_shifted QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC) = 1)
SELECT i.patient_id, i.site_code, i.recorded_at, count(DISTINCT p.prediction_id) AS failed_scores
FROM intake i LEFT JOIN predictions p ON p.patient_id = i.patient_id
GROUP BY i.patient_id, i.site_code, i.recorded_at
HAVING count(CASE WHEN NOT isnan(p.y_score) THEN 1 END) = 0
