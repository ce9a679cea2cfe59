-- uses: _boxed_values
SELECT * EXCLUDE (q1, median_value, q3) FROM _boxed_values WHERE side IS NOT NULL
