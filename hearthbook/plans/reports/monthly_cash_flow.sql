-- uses: cash_ledger transfer_matching aggregator_overlap
WITH left_out AS (
    SELECT out_account AS source_account, out_row_id AS row_id FROM transfer_matching
    UNION SELECT in_account, in_row_id FROM transfer_matching
    UNION SELECT 'mint', row_id FROM aggregator_overlap
), months AS (
    SELECT household_id, date_trunc('month', tx_date)::DATE AS month_start, count(*) AS n_rows,
           sum(if(tx_amount > 0, tx_amount, 0))::DECIMAL(28, 4) AS income,
           sum(if(tx_amount < 0, -tx_amount, 0))::DECIMAL(28, 4) AS spend
    FROM cash_ledger ANTI JOIN left_out USING (source_account, row_id)
    WHERE tx_date IS NOT NULL AND tx_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (income - spend)::DOUBLE / nullif(income, 0)::DOUBLE AS savings_rate,
       (sum(income - spend) OVER (PARTITION BY household_id
                                  ORDER BY month_start))::DECIMAL(28, 4) AS saved_to_date
FROM months
