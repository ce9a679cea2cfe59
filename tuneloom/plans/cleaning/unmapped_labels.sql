-- uses: _families
SELECT source_dataset, label_key, sum(uses)::BIGINT AS row_count, count(*) AS spelling_count,
       first(track_genre ORDER BY uses DESC, track_genre) AS top_spelling
FROM (SELECT source_dataset, track_genre, count(*) AS uses FROM _raw_labels GROUP BY ALL)
JOIN _families USING (track_genre)
WHERE is_labelled AND NOT is_mapped
GROUP BY source_dataset, label_key
