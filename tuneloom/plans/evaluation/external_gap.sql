WITH held_out AS (
    SELECT *, (label = prediction)::INTEGER AS hit FROM predictions
    WHERE label IS NOT NULL AND split_name IN ('test', 'external')
    QUALIFY count(DISTINCT split_name) OVER (PARTITION BY run_id) = 2
)
SELECT run_id, label,
       count(*) FILTER (split_name = 'test') AS test_rows,
       count(*) FILTER (split_name = 'external') AS external_rows,
       avg(hit) FILTER (split_name = 'test') AS test_recall,
       avg(hit) FILTER (split_name = 'external') AS external_recall,
       test_recall - external_recall AS recall_drop
FROM held_out
GROUP BY run_id, label
