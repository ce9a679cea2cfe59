-- uses: _filled_categories
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS slot_no,
       category = filler AS is_fill,
       count(*) FILTER (source_dataset = 'spotify') AS fitted_rows,
       count(*) FILTER (source_dataset <> 'spotify') AS external_rows
FROM _filled_categories
GROUP BY feature, category, filler
HAVING fitted_rows > 0
