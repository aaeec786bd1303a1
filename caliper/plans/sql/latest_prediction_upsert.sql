-- Latest logged score per patient and model version.
WITH d AS (SELECT DISTINCT prediction_id, patient_id, lower(regexp_replace(model_version, '^\s+|\s+$', '', 'g')) AS model_version,
                  scored_at, CASE WHEN isnan(y_score) THEN NULL ELSE y_score END AS y_score FROM predictions)
SELECT patient_id, model_version, prediction_id, timezone('UTC', scored_at) AS scored_at, y_score
FROM d QUALIFY row_number() OVER (PARTITION BY patient_id, model_version ORDER BY scored_at DESC, prediction_id DESC) = 1
