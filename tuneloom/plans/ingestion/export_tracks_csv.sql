-- uses: clean_tracks
SELECT * FROM clean_tracks
