SELECT p.*,
       label = prediction AS is_correct,
       list_max(probabilities) AS confidence,
       if(label IS NULL, NULL, list_sort([label, prediction]) IN (
           ['electronic', 'jazz_blues_classical'], ['hip_hop_rnb', 'jazz_blues_classical'],
           ['jazz_blues_classical', 'pop'], ['acoustic_folk_country', 'electronic'],
           ['latin_world', 'rock'])) AS is_costly,
       CASE WHEN len(classes) >= 2 THEN list_transform(
           list_reverse_sort(list_transform(probabilities, lambda x, i: {'p': x, 'i': i})),
           lambda entry: classes[entry.i]) END AS ranking
FROM predictions p LEFT JOIN model_runs USING (run_id)
