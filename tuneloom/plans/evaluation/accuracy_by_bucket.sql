-- uses: _first_listings, bucket_features
SELECT run_id, feature, coalesce(category, 'unknown') AS bucket, count(*) AS row_count,
       avg((label = prediction)::INTEGER) AS accuracy
FROM predictions
JOIN _first_listings USING (track_id)
JOIN (
    FROM bucket_features UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE row_no)))
) USING (row_no)
WHERE label IS NOT NULL AND split_name IN ('validation', 'test')
GROUP BY run_id, feature, category
