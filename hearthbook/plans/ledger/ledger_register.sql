-- uses: account_transactions
SELECT household_id, row_number() OVER lines AS line_no, source_account, row_id,
       local_date AS tx_date, tx_merchant, tx_amount,
       (sum(coalesce(tx_amount, 0)) OVER lines)::DECIMAL(28, 4) AS running_total
FROM (SELECT DISTINCT * EXCLUDE (tx_note, order_row_id) FROM account_transactions)
WHERE source_account != 'amazon'
WINDOW lines AS (PARTITION BY household_id ORDER BY utc_time NULLS FIRST, source_account, row_id)
