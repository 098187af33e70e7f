-- uses: outflows
SELECT CASE WHEN household_id IS NULL THEN 'all'
            WHEN tx_year IS NULL THEN 'household'
            WHEN category IS NULL THEN 'year'
            ELSE 'category' END AS level,
       household_id, tx_year, category, count(*) AS n_rows, sum(spend)::DECIMAL(28, 4) AS spend,
       count(DISTINCT tx_merchant) AS n_merchants
FROM (SELECT *, if(tx_category != '', tx_category, 'Uncategorized') AS category FROM outflows)
WHERE tx_date IS NOT NULL
GROUP BY ROLLUP (household_id, tx_year, category)
HAVING count(*) > 0
