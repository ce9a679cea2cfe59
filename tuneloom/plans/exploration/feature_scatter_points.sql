-- uses: clean_tracks
SELECT source_dataset, row_no, genre_family, energy, acousticness, track_name, artists
FROM clean_tracks
WHERE energy IS NOT NULL AND acousticness IS NOT NULL
