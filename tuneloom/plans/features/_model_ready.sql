-- uses: clean_tracks as _feature_input, _derived
SELECT * FROM _derived
