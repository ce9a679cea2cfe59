SELECT 'spotify' AS source_dataset, track_genre FROM spotify_tracks
UNION ALL SELECT 'fma', track_genre_top FROM fma_tracks
UNION ALL SELECT 'gtzan', label FROM gtzan_features
