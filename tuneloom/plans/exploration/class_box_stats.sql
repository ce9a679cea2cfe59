-- uses: _boxed_values
SELECT genre_family, count(*) AS value_count,
       min(feature_value) FILTER (side IS NULL) AS whisker_low, q1, median_value, q3,
       max(feature_value) FILTER (side IS NULL) AS whisker_high, count(side) AS outlier_count
FROM _boxed_values
WHERE feature = 'danceability'
GROUP BY genre_family, q1, median_value, q3
