-- uses: statement_scan
-- One row per statement that can be loaded.
SELECT file_id, household_id, arrived_at, account,
       if(len(headers) > 0, 0, greatest(header_row, 1)) AS header_no,
       if(header_no = 0, headers, cells) AS titles,
       list_filter(titles, lambda title: title IS NOT NULL) AS names
FROM statement_scan
JOIN statement_files USING (file_id)
LEFT JOIN account_specs USING (account)
WHERE record_no = greatest(header_no, 1)
  AND len(titles) = len(cells)
  AND len(names) = list_unique(names)
