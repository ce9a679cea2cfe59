WITH labelled AS (
    SELECT run_id, split_name, label AS class_name, count(*) AS support,
           count(*) FILTER (label = prediction) AS correct
    FROM predictions WHERE label IS NOT NULL GROUP BY run_id, split_name, label
), guessed AS (
    SELECT run_id, split_name, prediction AS class_name, count(*) AS predicted
    FROM predictions WHERE label IS NOT NULL GROUP BY ALL
)
SELECT run_id, split_name, class_name,
       coalesce(correct / predicted, 0) AS precision_score,
       coalesce(correct / labelled.support, 0) AS recall_score,
       if(correct > 0, 2 / (1 / precision_score + 1 / recall_score), 0) AS f1_score,
       coalesce(labelled.support, 0) AS support
FROM labelled FULL JOIN guessed USING (run_id, split_name, class_name)
