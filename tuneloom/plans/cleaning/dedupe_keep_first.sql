SELECT row_no, track_id, track_name, artists, album_name, popularity, duration_ms, track_genre,
       count(*) OVER (PARTITION BY track_id) AS listing_count
FROM spotify_tracks
WHERE regexp_matches(track_genre, '[^\t-\r\x85\pZ]')
QUALIFY row_no = min(row_no) OVER (PARTITION BY track_id)
