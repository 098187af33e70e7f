-- uses: cash_ledger
SELECT *, -tx_amount AS spend, year(tx_date)::INT AS tx_year FROM cash_ledger WHERE tx_amount < 0
