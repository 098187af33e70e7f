-- uses: stored_rows
SELECT household_id, account, created, load_no, count(*) AS n_rows,
       count(*) FILTER (NOT is_live) AS n_duplicates,
       min(tx_date) AS first_tx, max(tx_date) AS last_tx,
       count(*) FILTER (is_live AND tx_date < reached) AS n_late
FROM (
    SELECT *, dense_rank() OVER loads AS load_no,
           max(tx_date) OVER (loads GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM stored_rows
    WINDOW loads AS (PARTITION BY household_id, account ORDER BY created)
)
GROUP BY household_id, account, created, load_no
