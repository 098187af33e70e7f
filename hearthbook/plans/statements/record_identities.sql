-- uses: header_promotion cleaned_cells
-- Each data record with the values that identify it, and the required cells that it misses.
WITH identities AS (
    SELECT file_id, record_no,
           list(coalesce(cleaned, if(declared_type = 'TEXT', 'nan', 'None')) ORDER BY place) AS identity
    FROM (SELECT *, unnest(identity_columns) AS wanted,
                 generate_subscripts(identity_columns, 1) AS place
          FROM cleaned_cells)
    WHERE wanted = column_name
    GROUP BY file_id, record_no
), missing AS (
    SELECT file_id, record_no, list(column_name ORDER BY column_no) AS missing_columns
    FROM cleaned_cells
    WHERE is_required AND raw_value IS NULL
    GROUP BY file_id, record_no
)
SELECT file_id, record_no, household_id, account, arrived_at, identity, missing_columns,
       sha256(account || coalesce(array_to_string(identity, ''), '')) AS unique_hash
FROM header_promotion
JOIN statement_files USING (file_id)
LEFT JOIN identities USING (file_id, record_no)
LEFT JOIN missing USING (file_id, record_no)
