-- uses: _label_keys
SELECT label_key, last(family ORDER BY entry_no, step) AS family, count(*) AS definition_count,
       count(DISTINCT family) > 1 AS is_clash
FROM (
    SELECT entry_no, 1 AS step, family, alias AS track_genre FROM genre_aliases
    UNION ALL SELECT min(entry_no), 0, family, family FROM genre_aliases GROUP BY family
) JOIN _label_keys USING (track_genre)
GROUP BY label_key
