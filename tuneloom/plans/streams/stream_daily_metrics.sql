-- uses: _judged_predictions
SELECT run_id, scored_at::DATE AS scored_day, count(*) AS row_count, count(label) AS labelled_rows,
       avg(is_correct::INTEGER) AS accuracy,
       avg(is_costly::INTEGER) AS costly_misclassification_rate,
       avg(is_correct::INTEGER) FILTER (confidence >= 0.65) AS high_confidence_accuracy
FROM _judged_predictions
GROUP BY run_id, scored_day
