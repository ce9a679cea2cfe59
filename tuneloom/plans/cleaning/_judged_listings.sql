-- uses: _masked_listings, _families
WITH screened AS (
    SELECT l.*, genre_family, first(row_no) OVER track AS first_row_no,
           CASE WHEN is_labelled IS NOT TRUE THEN 'unlabelled'
                WHEN row_number() OVER track > 1 THEN 'duplicate'
                WHEN duration_ms NOT BETWEEN 30000 AND 1200000 THEN 'duration' END AS reason
    FROM _masked_listings l LEFT JOIN _families USING (track_genre)
    WINDOW track AS (PARTITION BY is_labelled, source_dataset, track_id ORDER BY row_no, meta_row_no)
)
SELECT * REPLACE (coalesce(
    reason,
    if(count(*) FILTER (reason IS NULL) OVER (PARTITION BY genre_family) < 10, 'rare_class', NULL)
) AS reason)
FROM screened
