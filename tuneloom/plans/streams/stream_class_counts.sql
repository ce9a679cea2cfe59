-- uses: _families
SELECT exported_at::DATE AS export_day, genre_family, count(*) AS listing_count,
       count(*) FILTER (NOT is_mapped) AS unmapped_count
FROM spotify_tracks JOIN _families USING (track_genre)
WHERE is_labelled AND exported_at IS NOT NULL
GROUP BY export_day, genre_family
