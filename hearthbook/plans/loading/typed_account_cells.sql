-- uses: ingest_statements dates_to_utc clean_amounts normalize_text
SELECT household_id, account, file_id, record_no, tags, column_name, instant, amount,
       clean_value AS text
FROM ingest_statements
JOIN (
    FROM dates_to_utc UNION ALL BY NAME FROM clean_amounts UNION ALL BY NAME FROM normalize_text
) AS cells USING (file_id, record_no, account)
WHERE instant IS NOT NULL OR amount IS NOT NULL OR clean_value IS NOT NULL
