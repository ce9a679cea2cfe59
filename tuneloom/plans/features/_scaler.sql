-- uses: _fitted_values
SELECT feature, count(*) - count(value) AS filled_rows, fill_value,
       avg(coalesce(value, fill_value)) AS mean_value,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, fill_value))) AS scale_value
FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS fill_value FROM _fitted_values)
WHERE fill_value IS NOT NULL
GROUP BY feature, fill_value
