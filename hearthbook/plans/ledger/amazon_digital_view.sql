SELECT household_id, account AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       account, tx_date, product_name AS tx_merchant, our_price AS tx_amount,
       NULL::TEXT AS tx_category,
       asin || ', ' || order_ref || concat(', ', gift_message) AS tx_note
FROM digital_rows
WHERE account = 'amazon_digital' AND tags IS DISTINCT FROM 'duplicate'
