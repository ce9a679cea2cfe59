-- uses: _families
SELECT row_no, label_key, genre_family, coalesce(is_mapped, false) AS is_mapped
FROM spotify_tracks LEFT JOIN _families USING (track_genre)
