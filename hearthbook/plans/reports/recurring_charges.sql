-- uses: outflows
WITH days AS (
    SELECT household_id, tx_merchant, tx_date, sum(spend)::DECIMAL(28, 4) AS amount,
           tx_date - lag(tx_date) OVER bill AS gap,
           sum(spend) != lag(sum(spend)) OVER bill AS is_change
    FROM outflows
    WHERE tx_date IS NOT NULL AND tx_merchant IS NOT NULL AND source_account != 'mint'
    GROUP BY household_id, tx_merchant, tx_date
    WINDOW bill AS (PARTITION BY household_id, tx_merchant ORDER BY tx_date)
)
SELECT household_id, tx_merchant, count(*) AS n_charges, min(tx_date) AS first_date,
       max(tx_date) AS last_date, arg_max(amount, tx_date) AS last_amount,
       count(*) FILTER (is_change) AS n_price_changes,
       (max(tx_date) + INTERVAL 1 MONTH)::DATE AS next_due
FROM days
GROUP BY household_id, tx_merchant
HAVING count(*) >= 4 AND avg((gap BETWEEN 26 AND 35)::INT) >= 0.75
