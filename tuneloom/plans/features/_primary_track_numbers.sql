-- uses: _track_numbers
SELECT * FROM _track_numbers WHERE source_dataset = 'spotify'
