-- uses: integrate_sources
SELECT source_dataset, sum(n)::BIGINT AS row_count, count(*) AS key_count,
       sum(n - 1)::BIGINT AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_keys,
       max(n) AS largest_key_rows, coalesce(max(n) FILTER (track_id IS NULL), 0) AS null_key_rows
FROM (SELECT source_dataset, track_id, count(*) AS n FROM integrate_sources GROUP BY ALL)
GROUP BY source_dataset
