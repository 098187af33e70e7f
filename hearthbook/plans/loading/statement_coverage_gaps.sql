-- uses: cash_ledger
SELECT household_id, source_account,
       (date_trunc('month', previous) + INTERVAL 1 MONTH)::DATE AS gap_start,
       (date_trunc('month', tx_date) - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', previous, tx_date) - 1)::INT AS n_months,
       previous AS last_date_before, tx_date AS first_date_after
FROM (SELECT *, lag(tx_date) OVER (PARTITION BY household_id, source_account
                                   ORDER BY tx_date) AS previous
      FROM cash_ledger
      WHERE tx_date IS NOT NULL)
WHERE n_months > 0
