SELECT run_id, split_name, label, prediction, count(DISTINCT prediction_id) AS row_count,
       count(DISTINCT prediction_id) FILTER (list_max(probabilities) >= 0.65) AS confident_count
FROM predictions
WHERE label IS NOT NULL
GROUP BY run_id, split_name, label, prediction
