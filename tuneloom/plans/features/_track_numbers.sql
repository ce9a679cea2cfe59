-- uses: _model_ready
SELECT source_dataset, row_no, feature, value
FROM _model_ready UNPIVOT INCLUDE NULLS (value FOR feature IN (
    popularity, duration_ms, danceability, energy, key, loudness, mode, speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, time_signature,
    COLUMNS('_(ratio|score|normalized|balance|minutes)$')))
