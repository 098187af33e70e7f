-- uses: card_transactions
SELECT row_id, household_id, source_account, merchant_name, tx_amount, tx_date,
       lag(row_id) OVER alike AS previous_row_id,
       (tx_date - lag(tx_date) OVER alike)::INT AS days_apart
FROM (
    SELECT *,
           trim(regexp_replace(tx_merchant, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), ' ') AS merchant_name
    FROM card_transactions
    WHERE tx_amount < 0 AND tx_date IS NOT NULL AND tx_merchant IS NOT NULL
)
WINDOW alike AS (PARTITION BY household_id, source_account, merchant_name, tx_amount
                 ORDER BY tx_date, row_id)
QUALIFY days_apart <= 3
