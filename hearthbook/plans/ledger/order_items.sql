-- The live order items, with their UTC day.
SELECT household_id, row_id AS order_row_id, product_name, total_owed, tx_date AS ordered_at,
       (tx_date AT TIME ZONE 'UTC')::DATE AS utc_day
FROM order_rows
WHERE account = 'amazon' AND tags IS DISTINCT FROM 'duplicate'
