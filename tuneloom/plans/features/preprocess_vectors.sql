-- uses: _primary_track_numbers as _fitted_values, _scaler, fit_category_encoder
WITH slots AS (
    SELECT source_dataset, row_no, feature, 0 AS slot_no,
           (coalesce(value, fill_value) - mean_value) / scale_value AS value
    FROM _track_numbers JOIN _scaler USING (feature)
    UNION ALL
    SELECT source_dataset, row_no, feature, slot_no, (t.category = e.category)::DOUBLE
    FROM _filled_categories t JOIN fit_category_encoder e USING (feature)
)
SELECT source_dataset, row_no, genre_family,
       list(value ORDER BY list_position(
           ['popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature', 'energy_acoustic_ratio', 'dance_valence_score', 'loudness_normalized',
            'tempo_normalized', 'energy_danceability_score', 'acoustic_instrumental_score',
            'speech_energy_score', 'valence_energy_score', 'liveness_energy_score',
            'acoustic_energy_balance', 'tempo_energy_score', 'popularity_energy_score',
            'duration_minutes', 'explicit', 'duration_bucket', 'speechiness_tier',
            'major_minor_flag', 'tempo_bucket', 'popularity_bucket', 'energy_bucket',
            'acousticness_bucket', 'instrumentalness_flag', 'valence_bucket'],
           feature), slot_no) AS features
FROM slots JOIN clean_tracks USING (source_dataset, row_no)
GROUP BY source_dataset, row_no, genre_family
