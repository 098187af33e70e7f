SELECT household_id, 'mint' AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       account_name AS account, tx_date, original_description AS tx_merchant,
       if(tx_type = 'debit', -amount, amount) AS tx_amount, category AS tx_category,
       trim(concat(description, ', ' || nullif(label_text, ''), ', ' || nullif(note, '')), ' ') AS tx_note
FROM aggregator_rows
WHERE aggregator_rows.account = 'mint' AND tags IS DISTINCT FROM 'duplicate'
