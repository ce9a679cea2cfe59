-- uses: _csv_fields
WITH files AS (
    SELECT delivery_id, arg_min(fields, record_id) AS header, count(*) - 1 AS record_count
    FROM _csv_fields WHERE file_name = 'spotify_tracks.csv' GROUP BY delivery_id
), checked AS (
    SELECT *, list_filter(
        ['track_id', 'track_name', 'artists', 'album_name', 'popularity', 'duration_ms', 'explicit',
         'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness',
         'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature', 'track_genre'],
        lambda name: NOT list_contains(header, name)) AS missing
    FROM files
)
SELECT delivery_id, len(missing) = 0 AS is_valid, len(missing)::INTEGER AS missing_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, record_count
FROM checked
