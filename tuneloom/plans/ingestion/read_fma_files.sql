-- uses: _csv_rows
WITH deliveries AS (
    SELECT delivery_id, list(target_column) AS offered
    FROM resolve_column_aliases
    WHERE file_name = 'fma_tracks.csv' AND source_column IS NOT NULL
    GROUP BY delivery_id
)
SELECT f.record_id, m.record_id AS meta_record_id, f.delivery_id, f.track_id,
       if('track_name' IN offered, m.track_name, '') AS track_name,
       if('artists' IN offered, m.artists, '') AS artists,
       if('album_name' IN offered, m.album_name, '') AS album_name,
       m.track_genre, f.acousticness, f.danceability, f.energy, f.instrumentalness, f.liveness,
       f.speechiness, f.tempo, f.valence
FROM _csv_rows f
JOIN deliveries USING (delivery_id)
LEFT JOIN _csv_rows m
  ON m.file_name = 'fma_tracks.csv' AND m.delivery_id = f.delivery_id AND m.track_id = f.track_id
WHERE f.file_name = 'fma_echonest.csv' AND 'track_genre' IN offered
