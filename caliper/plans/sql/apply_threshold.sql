-- Hard predictions at the inclusive 0.5 threshold.
WITH d AS (SELECT DISTINCT prediction_id, CASE WHEN isnan(y_score) THEN NULL ELSE y_score END AS y_score FROM predictions)
SELECT prediction_id, y_score, CAST(CASE WHEN y_score >= 0.5 THEN 1 WHEN y_score < 0.5 THEN 0 END AS INTEGER) AS y_pred FROM d
