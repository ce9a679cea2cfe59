-- uses: _archive_numbers
SELECT feature,
       count(*) FILTER (raw_text IS NULL) AS null_rows,
       count(number) AS number_rows,
       count(*) FILTER (raw_text IS NOT NULL AND number IS NULL) AS rejected_rows,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM _archive_numbers
GROUP BY feature
