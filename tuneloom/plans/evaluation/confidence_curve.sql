-- uses: _judged_predictions
SELECT run_id, split_name, threshold_pct,
       count(*) FILTER (confidence >= threshold_pct / 100) AS confident_rows,
       confident_rows / count(*) AS coverage,
       avg(is_correct::INTEGER) FILTER (confidence >= threshold_pct / 100) AS accuracy
FROM (SELECT *, unnest([35, 50, 65, 80, 95]) AS threshold_pct FROM _judged_predictions)
WHERE label IS NOT NULL
GROUP BY run_id, split_name, threshold_pct
