-- uses: clean_tracks
SELECT row_no, genre_family, count(*) OVER (PARTITION BY genre_family) AS class_rows,
       count(*) OVER () / (count(DISTINCT genre_family) OVER () * class_rows) AS weight
FROM clean_tracks
WHERE source_dataset = 'spotify'
