-- uses: _track_categories
WITH fills AS (
    SELECT feature, first(category ORDER BY uses DESC, category) AS filler
    FROM (
        SELECT feature, category, count(*) AS uses FROM _track_categories
        WHERE source_dataset = 'spotify' AND category IS NOT NULL GROUP BY ALL
    )
    GROUP BY feature
)
SELECT * REPLACE (coalesce(category, filler) AS category)
FROM _track_categories JOIN fills USING (feature)
