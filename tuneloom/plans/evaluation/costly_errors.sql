SELECT run_id, split_name, pair[1] AS family_a, pair[2] AS family_b,
       count(*) FILTER ([label, prediction] = pair) AS a_as_b,
       count(*) FILTER ([prediction, label] = pair) AS b_as_a,
       (a_as_b + b_as_a) / count(*) AS error_rate
FROM (
    SELECT *, unnest([
        ['jazz_blues_classical', 'electronic'], ['jazz_blues_classical', 'hip_hop_rnb'],
        ['acoustic_folk_country', 'electronic'], ['rock', 'latin_world'],
        ['pop', 'jazz_blues_classical']]) AS pair
    FROM predictions WHERE label IS NOT NULL
)
GROUP BY run_id, split_name, pair
