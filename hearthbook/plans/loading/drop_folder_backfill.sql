-- uses: statement_headers ingest_statements required_column_rejects
SELECT file_id, household_id,
       if(status = 'ignored', NULL, regexp_extract(file_path, '(?s)^(.*)/', 1)) AS account,
       status,
       (SELECT count(*) FROM ingest_statements AS r WHERE r.file_id = f.file_id) AS n_rows,
       (SELECT count(*) FROM ingest_statements AS r
        WHERE r.file_id = f.file_id AND tags = 'duplicate') AS n_duplicates,
       (SELECT count(*) FROM required_column_rejects AS r WHERE r.file_id = f.file_id) AS n_rejected,
       if(status = 'loaded',
          account || '/' || strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '_'
                  || regexp_extract(file_path, '[^/]*$'),
          NULL) AS completed_path
FROM (
    SELECT *, CASE WHEN NOT (file_path LIKE '%/%' AND file_path ILIKE '%.csv') THEN 'ignored'
                   WHEN file_id IN (SELECT file_id FROM statement_headers) THEN 'loaded'
                   ELSE 'failed' END AS status
    FROM statement_files
) AS f
