-- uses: _definitions
SELECT track_genre, is_labelled, label_key, coalesce(family, label_key) AS genre_family,
       family IS NOT NULL AS is_mapped
FROM _label_keys LEFT JOIN _definitions USING (label_key)
