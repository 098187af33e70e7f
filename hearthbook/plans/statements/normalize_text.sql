-- uses: statement_cells
SELECT file_id, record_no, column_name, account, raw_value,
       trim(regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), ' ') AS clean_value
FROM statement_cells
WHERE declared_type = 'TEXT' AND raw_value IS NOT NULL
