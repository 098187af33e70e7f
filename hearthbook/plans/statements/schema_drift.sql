-- uses: statement_headers
SELECT file_id, household_id, account, first_file_id,
       CASE WHEN list_sort(names) = list_sort(first_names) THEN 'reordered'
            WHEN len(names) = len(first_names) THEN 'renamed'
            ELSE 'resized' END AS drift,
       list_filter(names, lambda name: NOT list_contains(first_names, name)) AS added_columns,
       list_filter(first_names, lambda name: NOT list_contains(names, name)) AS lost_columns
FROM (
    SELECT *, first_value(file_id) OVER arrival AS first_file_id,
           first_value(names) OVER arrival AS first_names
    FROM statement_headers
    WINDOW arrival AS (PARTITION BY household_id, account ORDER BY arrived_at, file_id)
)
WHERE names != first_names
