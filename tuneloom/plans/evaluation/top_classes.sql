SELECT prediction_id,
       row_number() OVER (PARTITION BY prediction_id ORDER BY probability DESC, place)::INTEGER
           AS rank_no,
       class_name, probability, class_name IS NOT DISTINCT FROM label AS is_label
FROM (
    SELECT prediction_id, label, unnest(classes) AS class_name,
           unnest(probabilities) AS probability, generate_subscripts(classes, 1) AS place
    FROM (SELECT DISTINCT * FROM predictions) JOIN model_runs USING (run_id)
    WHERE probabilities IS NOT NULL
)
QUALIFY rank_no <= 12
