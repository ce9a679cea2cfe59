-- uses: clean_tracks
WITH stages AS (
    SELECT false AS is_cleaned, * EXCLUDE (row_no, meta_row_no) FROM integrate_sources
    UNION ALL SELECT true, * EXCLUDE (row_no, genre_family) FROM clean_tracks
), cells AS (
    UNPIVOT (
        SELECT is_cleaned, source_dataset, COLUMNS(* EXCLUDE (is_cleaned, source_dataset)) IS NULL
        FROM stages
    ) ON COLUMNS(* EXCLUDE (is_cleaned, source_dataset)) INTO NAME column_name VALUE is_missing
)
SELECT source_dataset, column_name,
       count(*) FILTER (NOT is_cleaned) AS raw_rows,
       count(*) FILTER (NOT is_cleaned AND is_missing) AS raw_nulls,
       count(*) FILTER (is_cleaned) AS cleaned_rows,
       count(*) FILTER (is_cleaned AND is_missing) AS cleaned_nulls,
       cleaned_nulls / nullif(cleaned_rows, 0) AS cleaned_null_share
FROM cells
GROUP BY source_dataset, column_name
