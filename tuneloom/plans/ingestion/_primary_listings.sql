WITH numbers AS (
    SELECT row_no, popularity, duration_ms, danceability, energy, key, loudness, mode, speechiness,
           acousticness, instrumentalness, liveness, valence, tempo, time_signature
    FROM spotify_tracks
), finite AS (
    SELECT row_no,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE row_no)::DOUBLE)
                THEN COLUMNS(* EXCLUDE row_no)::DOUBLE END
    FROM numbers
)
SELECT row_no, track_id, track_name, artists, album_name, finite.popularity, finite.duration_ms,
       regexp_full_match(
           lower(explicit), '[\t-\r\x85\pZ]*(true|1|yes|y)[\t-\r\x85\pZ]*')::DOUBLE AS explicit,
       finite.* EXCLUDE (row_no, popularity, duration_ms), track_genre, 'spotify' AS source_dataset
FROM spotify_tracks JOIN finite USING (row_no)
