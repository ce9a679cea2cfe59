-- uses: _masked_listings
WITH raw AS (
    SELECT row_no, list_count([popularity, duration_ms, danceability, energy, key, loudness, mode,
                               speechiness, acousticness, instrumentalness, liveness, valence, tempo,
                               time_signature]) AS known
    FROM spotify_tracks
), masked AS (
    SELECT row_no, popularity, duration_ms, danceability, energy, key, loudness, mode, speechiness,
           acousticness, instrumentalness, liveness, valence, tempo, time_signature
    FROM _masked_listings
    WHERE source_dataset = 'spotify' AND coalesce(duration_ms BETWEEN 30000 AND 1200000, true)
)
SELECT masked.*,
       (known - list_count([*COLUMNS(masked.* EXCLUDE row_no)]))::INTEGER AS masked_count
FROM masked JOIN raw USING (row_no)
