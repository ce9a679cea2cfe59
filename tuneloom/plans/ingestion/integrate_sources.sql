-- uses: _primary_listings, _archive_numbers, join_fma_metadata
SELECT row_no, NULL::BIGINT AS meta_row_no, * EXCLUDE row_no FROM _primary_listings
UNION ALL BY NAME
SELECT * EXCLUDE match_count REPLACE (track_id::VARCHAR AS track_id), 'fma' AS source_dataset
FROM join_fma_metadata
JOIN (
    PIVOT _archive_numbers
    ON feature IN ('acousticness', 'danceability', 'energy', 'instrumentalness', 'liveness',
                   'speechiness', 'tempo', 'valence')
    USING max(number) GROUP BY row_no
) USING (row_no)
UNION ALL BY NAME
SELECT row_no, 'gtzan_' || filename AS track_id, filename AS track_name, 'unknown' AS artists,
       'GTZAN' AS album_name, CASE WHEN isfinite(tempo) THEN tempo END AS tempo,
       label AS track_genre, 'gtzan' AS source_dataset
FROM gtzan_features
