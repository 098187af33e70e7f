-- uses: all_transactions
SELECT DISTINCT source_account, row_id, household_id, account, tx_date, tx_merchant, tx_amount,
       tx_category
FROM all_transactions
WHERE source_account != 'amazon'
