-- uses: record_identities
SELECT file_id, record_no, household_id, account, unique_hash,
       if(row_number() OVER (PARTITION BY household_id, account, unique_hash
                             ORDER BY arrived_at, file_id, record_no) = 1, '', 'duplicate') AS tags
FROM record_identities
WHERE missing_columns IS NULL
