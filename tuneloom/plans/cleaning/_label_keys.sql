-- uses: _raw_labels
SELECT track_genre,
       regexp_matches(track_genre, '[^\t-\r\x85\pZ]') AS is_labelled,
       CASE WHEN regexp_replace(replace(replace(lower(track_genre), '&', 'n'), 'and', 'n'),
                                '[^a-z0-9]', '', 'g') = 'rnb'
            THEN 'r-n-b'
            ELSE trim(regexp_replace(replace(lower(track_genre), '&', 'and'),
                                     '[^a-z0-9]+', '-', 'g'), '-')
       END AS label_key
FROM (
    SELECT track_genre FROM _raw_labels
    UNION SELECT alias FROM genre_aliases
    UNION SELECT family FROM genre_aliases
)
