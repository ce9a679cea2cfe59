SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY row_no)::INTEGER AS match_no,
       row_no, track_id, track_name, artists
FROM (
    SELECT search_id,
           lower(regexp_replace(query_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS term
    FROM search_terms
) JOIN spotify_tracks ON contains(lower(track_name), term) OR contains(lower(artists), term)
WHERE term <> ''
QUALIFY match_no <= 40
