SELECT household_id, account AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       account, tx_date, description AS tx_merchant,
       CASE WHEN account = 'chasecc' THEN amount
            WHEN account = 'psecucc' THEN -(principal + interest + fees)
            WHEN debit != 0 THEN -debit
            ELSE -credit END::DECIMAL(18, 4) AS tx_amount,
       if(account = 'citicc', NULL, category) AS tx_category,
       if(account = 'citicc', NULL, note) AS tx_note
FROM card_rows
WHERE account IN ('chasecc', 'citicc', 'psecucc') AND tags IS DISTINCT FROM 'duplicate'
