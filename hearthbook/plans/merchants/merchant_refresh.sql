-- uses: all_transactions
SELECT *, false AS is_new FROM merchants
UNION ALL BY NAME
SELECT tx_merchant AS merchant_id, true AS is_new,
       string_agg(DISTINCT tx_category, ',' ORDER BY tx_category) AS tx_category
FROM all_transactions ANTI JOIN merchants ON merchant_id = tx_merchant
WHERE tx_merchant IS NOT NULL
GROUP BY tx_merchant
