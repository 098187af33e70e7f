-- uses: statement_cells dates_to_utc clean_amounts normalize_text
-- Each cell with its cleaned value, written as it is hashed.
SELECT cells.*,
       coalesce(epoch(instant)::BIGINT::TEXT,
                regexp_replace(rtrim(amount::TEXT, '0'), '\.$', '.0'),
                clean_value) AS cleaned
FROM statement_cells AS cells
LEFT JOIN dates_to_utc USING (file_id, record_no, column_name)
LEFT JOIN clean_amounts USING (file_id, record_no, column_name)
LEFT JOIN normalize_text USING (file_id, record_no, column_name)
