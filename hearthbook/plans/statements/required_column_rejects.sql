-- uses: record_identities
SELECT file_id, record_no, household_id, account, unique_hash, missing_columns
FROM record_identities
WHERE missing_columns IS NOT NULL
