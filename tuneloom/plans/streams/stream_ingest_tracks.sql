-- uses: _masked_listings, _families
WITH outcomes AS (
    SELECT row_no, 'spotify' AS source_dataset, genre_family,
           CASE WHEN is_labelled IS NOT TRUE THEN 'unlabelled'
                WHEN duration_ms NOT BETWEEN 30000 AND 1200000 THEN 'duration'
                ELSE 'accepted' END AS outcome
    FROM spotify_tracks LEFT JOIN _families USING (track_genre)
)
SELECT * EXCLUDE (meta_row_no, source_dataset)
FROM _masked_listings JOIN outcomes USING (source_dataset, row_no) WHERE outcome = 'accepted'
UNION ALL
SELECT * EXCLUDE (meta_row_no, source_dataset) REPLACE (NULL AS genre_family)
FROM integrate_sources JOIN outcomes USING (source_dataset, row_no) WHERE outcome <> 'accepted'
