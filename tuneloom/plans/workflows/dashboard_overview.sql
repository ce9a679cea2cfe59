-- uses: clean_tracks
SELECT 'totals' AS section, 'tracks' AS item, count(*) AS item_value, 1 AS sort_no FROM clean_tracks
UNION ALL
SELECT 'totals', 'classes', count(DISTINCT genre_family), 2 FROM clean_tracks
UNION ALL
SELECT 'totals', 'sources', count(DISTINCT source_dataset), 3 FROM clean_tracks
UNION ALL
SELECT 'sources', source_dataset, (source_dataset IN ('spotify', 'fma'))::BIGINT,
       row_number() OVER (ORDER BY source_dataset)::INTEGER
FROM clean_tracks GROUP BY source_dataset
UNION ALL
SELECT 'classes', genre_family, count(*),
       row_number() OVER (ORDER BY count(*) DESC, genre_family)::INTEGER
FROM clean_tracks WHERE source_dataset IN ('spotify', 'fma') GROUP BY genre_family
