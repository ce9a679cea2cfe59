-- uses: _csv_columns
SELECT record_id, column_no, delivery_id, file_name, column_name,
       CASE WHEN fields[column_no] NOT IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN fields[column_no] END AS cell_text
FROM _csv_fields JOIN _csv_columns USING (delivery_id, file_name)
WHERE place > skipped AND len(fields) <= width
