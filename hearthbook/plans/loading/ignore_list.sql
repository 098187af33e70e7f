-- uses: ingest_statements
SELECT ingest_statements.*
FROM ingest_statements LEFT JOIN account_specs USING (account)
WHERE list_contains(ignore_hashes, unique_hash) IS NOT TRUE
