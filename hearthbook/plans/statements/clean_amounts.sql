-- uses: statement_cells
SELECT file_id, record_no, column_name, account, raw_value,
       if(regexp_full_match(kept, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'),
          try_cast(kept AS DECIMAL(18, 4)), NULL) AS amount
FROM (SELECT *, regexp_replace(raw_value, '[^0-9.-]', '', 'g') AS kept FROM statement_cells)
WHERE declared_type = 'NUMERIC' AND raw_value IS NOT NULL
