-- uses: _judged_listings
SELECT genre_family,
       count(*) FILTER (source_dataset = 'spotify') AS spotify_rows,
       count(*) FILTER (source_dataset = 'fma') AS fma_rows,
       count(*) FILTER (source_dataset = 'gtzan') AS gtzan_rows,
       count(*) AS total_rows,
       total_rows >= 10 AS is_kept,
       is_kept AND spotify_rows = 0 AS is_external_only
FROM _judged_listings
WHERE reason IS NULL OR reason = 'rare_class'
GROUP BY genre_family
