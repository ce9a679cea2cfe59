SELECT f.row_no, m.row_no AS meta_row_no, f.track_id, m.track_title AS track_name,
       m.artist_name AS artists, m.album_title AS album_name, m.track_genre_top AS track_genre,
       count(m.row_no) OVER (PARTITION BY f.row_no) AS match_count
FROM fma_echonest f LEFT JOIN fma_tracks m USING (track_id)
