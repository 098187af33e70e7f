-- uses: header_promotion
-- One row per named cell of a data record.
SELECT cells.*,
       CASE WHEN list_contains(datetime_columns, column_name) THEN 'DATETIME'
            WHEN list_contains(numeric_columns, column_name) THEN 'NUMERIC'
            ELSE 'TEXT' END AS declared_type,
       list_contains(required_columns, column_name) AS is_required,
       if(len(hash_columns) > 0, hash_columns, names) AS identity_columns
FROM (
    SELECT file_id, record_no, account, names, unnest(names) AS column_name,
           unnest(cells) AS raw_value, generate_subscripts(names, 1) AS column_no
    FROM header_promotion
) AS cells
LEFT JOIN account_specs USING (account)
