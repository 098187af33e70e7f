-- uses: account_transactions
SELECT merchant_id, tx_category,
       list(seen ORDER BY seen) FILTER (
           tx_category IS NULL OR NOT contains(',' || tx_category || ',', ',' || seen || ',')
       ) AS missing_categories,
       count(*)::INT AS n_observed
FROM merchants
JOIN (SELECT DISTINCT tx_merchant, tx_category AS seen FROM account_transactions)
  ON tx_merchant = merchant_id
WHERE category IS NULL AND seen != ''
GROUP BY merchant_id, tx_category
HAVING len(missing_categories) > 0
