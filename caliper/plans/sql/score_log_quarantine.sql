-- Logged scores with problems: unknown patient, missing or out-of-range score, unknown version.
WITH d AS (SELECT DISTINCT * FROM predictions),
k AS (SELECT DISTINCT patient_id FROM patients_shifted),
f AS (SELECT d.prediction_id,
             list_sort(list_filter([CASE WHEN k.patient_id IS NULL THEN 'patient' END,
                                    CASE WHEN d.y_score IS NULL OR isnan(d.y_score) THEN 'score_null' END,
                                    CASE WHEN NOT isnan(d.y_score) AND (d.y_score < 0 OR d.y_score > 1) THEN 'score_range' END,
                                    CASE WHEN lower(regexp_replace(d.model_version, '^\s+|\s+$', '', 'g')) NOT IN ('v1.0.0', 'v1.1.0', 'v2.0.0') THEN 'version' END],
                                   lambda x: x IS NOT NULL)) AS problems
      FROM d LEFT JOIN k USING (patient_id))
SELECT prediction_id, problems FROM f WHERE len(problems) > 0
