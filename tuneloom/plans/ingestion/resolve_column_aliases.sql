-- uses: _csv_columns
WITH wanted (file_name, target_column, candidates) AS (
    VALUES
        ('fma_tracks.csv', 'track_genre', ['track_genre_top', 'track_genre', 'genre_top', 'genre']),
        ('fma_tracks.csv', 'track_name', ['track_title', 'title']),
        ('fma_tracks.csv', 'artists', ['artist_name']),
        ('fma_tracks.csv', 'album_name', ['album_title']),
        ('gtzan_features.csv', 'track_genre', ['track_genre', 'genre', 'label', 'class']),
        ('gtzan_features.csv', 'artists', ['artist']),
        ('gtzan_features.csv', 'album_name', ['album'])
    UNION ALL
    SELECT 'fma_echonest.csv', x, ['echonest_audio_features_' || x, 'audio_features_' || x, x]
    FROM unnest(['acousticness', 'danceability', 'energy', 'instrumentalness', 'liveness',
                 'speechiness', 'tempo', 'valence']) AS features (x)
), files AS (
    SELECT delivery_id, file_name, list(column_name) AS header FROM _csv_columns GROUP BY ALL
)
SELECT delivery_id, file_name, target_column,
       list_filter(candidates, lambda name: list_contains(header, name))[1] AS source_column
FROM files JOIN wanted USING (file_name)
