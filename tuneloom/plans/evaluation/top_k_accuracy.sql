-- uses: _judged_predictions
SELECT run_id, split_name, k, count(ranking) AS ranked_rows,
       count(*) FILTER (list_contains(ranking[1:k], label)) AS hit_rows,
       hit_rows / nullif(ranked_rows, 0) AS accuracy
FROM (SELECT *, unnest([1, 3, 5, 12]) AS k FROM _judged_predictions)
WHERE label IS NOT NULL
GROUP BY run_id, split_name, k
