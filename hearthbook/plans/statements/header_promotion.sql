-- uses: statement_scan statement_headers
SELECT file_id, record_no, account, names,
       list_where(cells, list_transform(titles, lambda title: title IS NOT NULL)) AS cells
FROM statement_scan JOIN statement_headers USING (file_id, account)
WHERE record_no > header_no
