-- uses: dedupe_keep_first
SELECT row_no, track_id, track_name, track_genre, listing_count FROM dedupe_keep_first
