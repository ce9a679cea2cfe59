-- uses: _families
SELECT track_id, count(*) AS listing_count, count(DISTINCT genre_family) AS family_count,
       first(genre_family ORDER BY row_no) AS first_family,
       first(genre_family ORDER BY uses DESC, genre_family) AS top_family, max(uses) AS top_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY track_id, genre_family) AS uses
    FROM spotify_tracks JOIN _families USING (track_genre)
    WHERE is_labelled AND track_id IS NOT NULL
)
GROUP BY track_id
HAVING family_count > 1
