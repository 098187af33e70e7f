-- uses: cash_ledger
SELECT echo.row_id, household_id, echo.tx_date, tx_merchant, tx_amount,
       direct.source_account AS matched_account, direct.row_id AS matched_row_id,
       (echo.tx_date - direct.tx_date)::INT AS days_apart,
       count(*) OVER (PARTITION BY echo.row_id) AS n_candidates
FROM cash_ledger AS echo JOIN cash_ledger AS direct USING (household_id, tx_merchant, tx_amount)
WHERE echo.source_account = 'mint' AND matched_account != 'mint' AND days_apart BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY echo.row_id
                           ORDER BY days_apart, matched_account, matched_row_id) = 1
