-- uses: _judged_listings
SELECT * EXCLUDE (meta_row_no, first_row_no, reason) FROM _judged_listings WHERE reason IS NULL
