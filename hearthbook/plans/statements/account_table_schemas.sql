-- uses: statement_headers
WITH firsts AS (
    SELECT *, ['unique_hash', 'Tags', 'created'] || names AS all_names
    FROM statement_headers
    QUALIFY row_number() OVER (PARTITION BY household_id, account ORDER BY arrived_at, file_id) = 1
)
SELECT household_id, account, column_no::INT AS column_no, column_name,
       CASE WHEN column_no < 3 THEN 'TEXT'
            WHEN column_no = 3 OR list_contains(datetime_columns, column_name) THEN 'DATETIME'
            WHEN list_contains(numeric_columns, column_name) THEN 'NUMERIC'
            ELSE 'TEXT' END AS declared_type,
       file_id
FROM (SELECT *, unnest(all_names) AS column_name, generate_subscripts(all_names, 1) AS column_no
      FROM firsts)
LEFT JOIN account_specs USING (account)
