SELECT row_no, track_id, track_name, artists
FROM spotify_tracks
QUALIFY row_no = min(row_no) OVER (PARTITION BY track_id)
