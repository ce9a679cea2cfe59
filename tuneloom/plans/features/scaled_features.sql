-- uses: _primary_listings as _feature_input, _derived
SELECT row_no, loudness_normalized, tempo_normalized, tempo_energy_score, popularity_energy_score
FROM _derived
