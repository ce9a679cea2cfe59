-- uses: clean_tracks
SELECT source_dataset, row_no, feature, track_id, genre_family, feature_value,
       quantile_cont(feature_value, 0.25) OVER box AS q1,
       quantile_cont(feature_value, 0.5) OVER box AS median_value,
       quantile_cont(feature_value, 0.75) OVER box AS q3,
       CASE WHEN q1 - 1.5 * (q3 - q1) - feature_value > 1e-9 THEN 'low'
            WHEN feature_value - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
FROM clean_tracks UNPIVOT (feature_value FOR feature IN (
    danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence))
WINDOW box AS (PARTITION BY genre_family, feature)
