-- uses: classification_metrics
SELECT run_id, split_name, 'class' AS row_kind, * EXCLUDE (run_id, split_name) FROM _class_scores
UNION ALL
SELECT run_id, split_name, 'macro avg', '', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM _class_scores GROUP BY run_id, split_name
UNION ALL
SELECT run_id, split_name, 'weighted avg', '', sum(COLUMNS('_score$') * support) / sum(support),
       sum(support)::BIGINT
FROM _class_scores GROUP BY run_id, split_name
UNION ALL
SELECT run_id, split_name, 'accuracy', '', accuracy, accuracy, accuracy, row_count
FROM classification_metrics
