-- uses: account_transactions
SELECT household_id, source_account, row_id, short_hash, account, local_date AS tx_date,
       tx_merchant, tx_amount,
       coalesce(merchants.category, merchants.tx_category, own.tx_category) AS tx_category, tx_note
FROM account_transactions AS own LEFT JOIN merchants ON merchant_id = tx_merchant
