-- uses: _judged_listings
SELECT source_dataset, row_no, meta_row_no, track_id, track_genre, duration_ms, reason,
       if(reason = 'duplicate', first_row_no, NULL) AS first_row_no
FROM _judged_listings
WHERE reason IS NOT NULL
