-- uses: map_genre_family
SELECT *, (SELECT count(*) FROM map_genre_family m WHERE m.label_key = d.label_key) AS listing_count
FROM _definitions d
