WITH classes AS (
    SELECT run_id, split_name, label,
           (row_number() OVER (PARTITION BY run_id, split_name ORDER BY label) - 1)::INTEGER AS place
    FROM (SELECT DISTINCT run_id, split_name, label FROM predictions WHERE label IS NOT NULL)
), cells AS (
    SELECT run_id, split_name, t.label, p.label AS prediction, t.place AS label_no,
           p.place AS prediction_no
    FROM classes t JOIN classes p USING (run_id, split_name)
)
SELECT cells.*, count(prediction_id) AS row_count
FROM cells LEFT JOIN predictions USING (run_id, split_name, label, prediction)
GROUP BY ALL
