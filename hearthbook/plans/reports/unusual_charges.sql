-- uses: outflows
WITH usual AS (
    SELECT tx_merchant, list_sort(spends)[middle] AS median_spend, spends, middle
    FROM (SELECT tx_merchant, list(spend) AS spends, (count(*) + 1) // 2 AS middle
          FROM outflows
          GROUP BY tx_merchant
          HAVING count(*) >= 10)
)
SELECT source_account, row_id, household_id, tx_date, tx_merchant, spend, median_spend,
       median_deviation::DECIMAL(18, 4) AS median_deviation
FROM outflows
JOIN (SELECT tx_merchant, median_spend,
             list_sort(list_transform(spends, lambda one: abs(one - median_spend)))[middle]
                 AS median_deviation
      FROM usual) USING (tx_merchant)
WHERE spend > 3 * median_spend AND spend > median_spend + 10 * median_deviation
