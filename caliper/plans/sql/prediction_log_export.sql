-- The de-duplicated prediction log with canonical versions and NaN scores as NULL.
SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version,
       timezone('UTC', scored_at) AS scored_at, CASE WHEN isnan(y_score) THEN NULL ELSE y_score END AS y_score
FROM predictions
