-- uses: clean_tracks
SELECT genre_family,
       least(floor(energy * 32), 31)::INTEGER AS energy_cell,
       least(floor(acousticness * 32), 31)::INTEGER AS acousticness_cell,
       count(*) AS track_count,
       first(track_name ORDER BY row_no, source_dataset) AS example_name,
       first(artists ORDER BY row_no, source_dataset) AS example_artists
FROM clean_tracks
WHERE energy IS NOT NULL AND acousticness IS NOT NULL
GROUP BY genre_family, energy_cell, acousticness_cell
