-- uses: outflows
SELECT *, row_number() OVER ranking AS spend_rank,
       (sum(spend) OVER ranking)::DOUBLE / (sum(spend) OVER ())::DOUBLE AS cumulative_share
FROM (
    SELECT tx_merchant, count(*) AS n_rows, sum(spend)::DECIMAL(28, 4) AS spend
    FROM outflows LEFT JOIN merchants ON merchant_id = tx_merchant
    WHERE tx_merchant IS NOT NULL AND category IS NULL
    GROUP BY tx_merchant
)
WINDOW ranking AS (ORDER BY spend DESC, tx_merchant)
