SELECT file_id, household_id, file_path, arrived_at,
       regexp_extract(file_path, '(?s)^(.*)/', 1) AS account
FROM statement_files
WHERE file_path LIKE '%/%' AND file_path ILIKE '%.csv'
