-- uses: _csv_rows
WITH clips AS (
    SELECT * REPLACE (
        CASE WHEN 'track_id' IN supplied THEN track_id
             WHEN 'filename' IN supplied THEN 'gtzan_' || clip_name
             ELSE 'gtzan_' || (row_number() OVER (
                 PARTITION BY list_has_any(supplied, ['track_id', 'filename']) ORDER BY record_id) - 1)
        END AS track_id)
    FROM _csv_rows
    WHERE file_name = 'gtzan_features.csv' AND 'track_genre' IN supplied
)
SELECT * EXCLUDE (file_name, clip_name, supplied) REPLACE (
    if('filename' IN supplied, clip_name, track_id) AS track_name,
    if('artists' IN supplied, artists, 'unknown') AS artists,
    if('album_name' IN supplied, album_name, 'GTZAN') AS album_name)
FROM clips
