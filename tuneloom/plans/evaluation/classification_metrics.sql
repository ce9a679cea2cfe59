-- uses: _judged_predictions, _class_scores
SELECT run_id, split_name, count(*) AS row_count, avg(is_correct::INTEGER) AS accuracy,
       macro_f1, weighted_f1,
       avg(is_costly::INTEGER) AS costly_misclassification_rate,
       avg(is_correct::INTEGER) FILTER (confidence >= 0.65) AS high_confidence_accuracy,
       avg(list_contains(ranking[1:3], label)::INTEGER) AS top_3_accuracy
FROM _judged_predictions
JOIN (
    SELECT run_id, split_name, avg(f1_score) AS macro_f1,
           sum(f1_score * support) / sum(support) AS weighted_f1
    FROM _class_scores GROUP BY run_id, split_name
) USING (run_id, split_name)
WHERE label IS NOT NULL
GROUP BY run_id, split_name, macro_f1, weighted_f1
