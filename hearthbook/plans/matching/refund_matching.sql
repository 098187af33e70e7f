-- uses: card_transactions
SELECT refund.row_id AS refund_row_id, household_id, source_account, tx_merchant,
       refund.tx_amount AS amount, refund.tx_date AS refund_date,
       charge.row_id AS charge_row_id, charge.tx_date AS charge_date,
       (refund.tx_date - charge.tx_date)::INT AS days_to_refund
FROM card_transactions AS refund
JOIN card_transactions AS charge USING (household_id, source_account, tx_merchant)
WHERE refund.tx_amount > 0 AND charge.tx_amount = -refund.tx_amount
  AND days_to_refund BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY refund.row_id
                           ORDER BY charge.tx_date DESC, charge.row_id DESC) = 1
