SELECT household_id, account AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       account, tx_date,
       CASE WHEN account = 'paypal' THEN coalesce(contact_name, tx_type)
            WHEN amount < 0 THEN coalesce(to_name, destination)
            WHEN amount >= 0 THEN coalesce(from_name, destination)
            ELSE destination END AS tx_merchant,
       amount AS tx_amount, tx_type AS tx_category, if(account = 'venmo', note, NULL) AS tx_note
FROM wallet_rows
WHERE account IN ('venmo', 'paypal') AND tags IS DISTINCT FROM 'duplicate'
