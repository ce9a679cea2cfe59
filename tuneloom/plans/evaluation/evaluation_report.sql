-- uses: classification_metrics
SELECT run_id, split_name, metric, metric_value, row_count
FROM classification_metrics UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (run_id, split_name, row_count))))
WHERE split_name IN ('test', 'external') AND run_id IN (SELECT run_id FROM model_runs)
