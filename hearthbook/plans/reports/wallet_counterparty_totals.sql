-- uses: wallet_account_views
SELECT household_id, tx_merchant AS party, count(*) AS n_payments,
       sum(if(tx_amount < 0, -tx_amount, 0))::DECIMAL(28, 4) AS paid,
       sum(if(tx_amount > 0, tx_amount, 0))::DECIMAL(28, 4) AS received,
       (received - paid)::DECIMAL(28, 4) AS net,
       last(tx_date ORDER BY tx_date NULLS FIRST, row_id) AS last_at,
       last(tx_note ORDER BY tx_date NULLS FIRST, row_id) AS last_note
FROM wallet_account_views
WHERE source_account = 'venmo' AND tx_merchant IS NOT NULL AND tx_amount IS NOT NULL
GROUP BY household_id, tx_merchant
