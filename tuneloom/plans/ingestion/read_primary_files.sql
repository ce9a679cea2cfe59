-- uses: _csv_rows, check_required_columns
SELECT * EXCLUDE (file_name, clip_name, supplied)
FROM _csv_rows
WHERE file_name = 'spotify_tracks.csv'
  AND delivery_id IN (SELECT delivery_id FROM check_required_columns WHERE is_valid)
