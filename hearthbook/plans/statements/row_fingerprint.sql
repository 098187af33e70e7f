-- uses: record_identities
SELECT file_id, record_no, account, unique_hash FROM record_identities
