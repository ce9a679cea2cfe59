-- uses: _primary_listings as _feature_input, _derived
SELECT row_no, duration_bucket, speechiness_tier, major_minor_flag, tempo_bucket, popularity_bucket,
       energy_bucket, acousticness_bucket, instrumentalness_flag, valence_bucket
FROM _derived
