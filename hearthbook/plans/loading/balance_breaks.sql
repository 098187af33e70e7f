WITH moves AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY household_id, account
                                             ORDER BY tx_date, row_id) AS moved
    FROM bank_rows
    WHERE tags IS DISTINCT FROM 'duplicate' AND tx_date IS NOT NULL
      AND account IN ('psecuch', 'psecudr', 'psecuxd', 'psecupe')
)
SELECT row_id, household_id, account, tx_date, lag(row_id) OVER printed AS previous_row_id, balance,
       (lag(balance) OVER printed + moved - lag(moved) OVER printed)::DECIMAL(28, 4) AS expected_balance,
       (balance - expected_balance)::DECIMAL(28, 4) AS difference
FROM moves
WHERE balance IS NOT NULL
WINDOW printed AS (PARTITION BY household_id, account ORDER BY tx_date, row_id)
QUALIFY difference != 0
