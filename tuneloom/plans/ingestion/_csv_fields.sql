SELECT record_id, delivery_id, file_name,
       row_number() OVER (PARTITION BY delivery_id, file_name ORDER BY record_id) AS place,
       list_transform(
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
FROM csv_records
