-- uses: _track_numbers, _track_categories
WITH numbers AS (
    FROM _track_numbers
    UNION ALL SELECT source_dataset, row_no, 'explicit', explicit FROM clean_tracks
)
SELECT source_dataset, row_no, feature,
       if(feature IN ('danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
                      'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
                      'time_signature'), 'audio', 'other') AS feature_group,
       value AS number_value, if(value IS NULL, '', NULL) AS text_value
FROM numbers
WHERE value IS NOT NULL OR feature_group = 'other'
UNION ALL
SELECT source_dataset, row_no, feature, 'other', NULL, coalesce(category, '')
FROM _track_categories WHERE feature <> 'explicit'
