SELECT household_id, account AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       account, tx_date, product_name AS tx_merchant, total_owed AS tx_amount,
       'AMAZON' AS tx_category, purchase_order || ', ' || order_ref AS tx_note
FROM order_rows
WHERE account = 'amazon' AND tags IS DISTINCT FROM 'duplicate'
