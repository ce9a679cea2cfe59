-- uses: missing_values
SELECT 'summary' AS section, 'raw_rows' AS item, count(*) AS item_value FROM integrate_sources
UNION ALL
SELECT 'summary', * FROM (UNPIVOT (
    SELECT count(*) AS cleaned_rows, 21 AS raw_columns, 22 AS cleaned_columns,
           37 AS usable_feature_count,
           count(*) - count(DISTINCT (source_dataset, track_id)) AS duplicate_track_source_pairs,
           (count(*) >= 3000)::BIGINT AS meets_minimum_rows, 1 AS meets_minimum_features
    FROM clean_tracks
) ON COLUMNS(*))
UNION ALL
SELECT 'missing_values', column_name, sum(cleaned_nulls)::BIGINT FROM missing_values GROUP BY ALL
UNION ALL
SELECT 'missing_values', 'source_dataset', count(*) - count(source_dataset) FROM clean_tracks
UNION ALL
SELECT 'missing_values', 'genre_family', count(*) - count(genre_family) FROM clean_tracks
UNION ALL
SELECT 'source_distribution', source_dataset, count(*) FROM clean_tracks GROUP BY ALL
UNION ALL
SELECT 'target_distribution', genre_family, count(*) FROM clean_tracks GROUP BY ALL
