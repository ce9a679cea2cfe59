-- uses: _csv_fields
WITH files AS (
    SELECT delivery_id, file_name, len(fields) AS width,
           CASE WHEN fields[1] = 'track_id' THEN 1
                WHEN file_name = 'fma_tracks.csv' THEN 2
                WHEN file_name = 'fma_echonest.csv' THEN 3
                ELSE 1 END AS depth,
           unnest(generate_series(1, len(fields)))::INTEGER AS column_no
    FROM _csv_fields WHERE place = 1
)
SELECT delivery_id, file_name, width, column_no,
       depth + count(*) FILTER (depth > 1 AND place > depth AND fields[1] = 'track_id') AS skipped,
       CASE WHEN depth > 1 AND column_no = 1 THEN 'track_id'
            ELSE coalesce(string_agg(fields[column_no], '_' ORDER BY place)
                          FILTER (place <= depth AND fields[column_no] <> ''), '')
       END AS column_name
FROM files JOIN _csv_fields USING (delivery_id, file_name)
WHERE place <= depth + 1
GROUP BY delivery_id, file_name, width, column_no, depth
