-- uses: cash_ledger
SELECT sent.source_account AS out_account, sent.row_id AS out_row_id, household_id,
       sent.tx_date AS out_date, got.source_account AS in_account, got.row_id AS in_row_id,
       got.tx_date AS in_date, got.tx_amount AS amount
FROM cash_ledger AS sent JOIN cash_ledger AS got USING (household_id)
WHERE got.tx_amount > 0 AND sent.tx_amount = -got.tx_amount AND abs(in_date - out_date) <= 3
  AND out_account != in_account AND 'mint' NOT IN (out_account, in_account)
QUALIFY row_number() OVER (PARTITION BY out_account, out_row_id
                           ORDER BY abs(in_date - out_date), in_account, in_row_id) = 1
    AND row_number() OVER (PARTITION BY in_account, in_row_id
                           ORDER BY abs(in_date - out_date), out_account, out_row_id) = 1
