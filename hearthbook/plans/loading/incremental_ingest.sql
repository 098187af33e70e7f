-- uses: ingest_statements stored_rows
SELECT * REPLACE (if(seen_before, 'duplicate', tags) AS tags)
FROM (
    SELECT *, (household_id, account, unique_hash) IN (
                  SELECT (household_id, account, unique_hash) FROM stored_rows) AS seen_before
    FROM ingest_statements
)
