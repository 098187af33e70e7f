-- uses: account_transactions card_transactions
WITH totals AS (
    SELECT household_id, order_ref, count(*) AS n_items,
           sum(total_owed)::DECIMAL(28, 4) AS order_total, min(local_date) AS order_date
    FROM order_rows JOIN account_transactions USING (household_id, row_id)
    WHERE source_account = 'amazon' AND order_ref IS NOT NULL
    GROUP BY household_id, order_ref
)
SELECT totals.*, count(row_id) AS n_candidates,
       first(row_id ORDER BY tx_date, row_id) AS charge_row_id, min(tx_date) AS charge_date
FROM totals
LEFT JOIN card_transactions AS charge
  ON charge.household_id = totals.household_id AND tx_amount = -order_total
 AND tx_date - order_date BETWEEN 0 AND 3
GROUP BY ALL
