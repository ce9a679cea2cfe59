-- uses: _primary_listings as _feature_input, _derived
SELECT row_no, energy_acoustic_ratio, dance_valence_score, energy_danceability_score,
       acoustic_instrumental_score, speech_energy_score, valence_energy_score,
       liveness_energy_score, acoustic_energy_balance, duration_minutes
FROM _derived
