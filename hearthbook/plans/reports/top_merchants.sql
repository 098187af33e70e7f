-- uses: outflows
WITH yearly AS (
    SELECT household_id, tx_year, tx_merchant, count(*) AS n_rows, sum(spend)::DECIMAL(28, 4) AS spend
    FROM outflows
    WHERE tx_date IS NOT NULL AND tx_merchant IS NOT NULL
    GROUP BY ALL
)
SELECT household_id, tx_year,
       row_number() OVER (rivals ORDER BY spend DESC, tx_merchant)::INT AS spend_rank,
       tx_merchant, n_rows, spend, spend::DOUBLE / (sum(spend) OVER rivals)::DOUBLE AS spend_share,
       previous_spend
FROM yearly
LEFT JOIN (SELECT household_id, tx_year + 1 AS tx_year, tx_merchant, spend AS previous_spend
           FROM yearly) USING (household_id, tx_year, tx_merchant)
WINDOW rivals AS (PARTITION BY household_id, tx_year)
QUALIFY spend_rank <= 10
