-- uses: cleaned_cells
SELECT account, column_name, declared_type,
       count(*) AS n_cells,
       count(*) - count(raw_value) AS n_missing,
       count(raw_value) - count(cleaned) AS n_unreadable,
       count(DISTINCT cleaned) AS n_distinct,
       first(raw_value ORDER BY n_alike DESC, raw_value)
           FILTER (raw_value IS NOT NULL AND cleaned IS NULL) AS commonest_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY account, column_name, raw_value) AS n_alike
      FROM cleaned_cells)
GROUP BY account, column_name, declared_type
