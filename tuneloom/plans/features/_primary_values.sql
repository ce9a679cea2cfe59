-- uses: _primary_listings
SELECT feature, value
FROM _primary_listings UNPIVOT INCLUDE NULLS (value FOR feature IN (
    popularity, duration_ms, danceability, energy, key, loudness, mode, speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, time_signature))
