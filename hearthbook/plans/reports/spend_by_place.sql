-- uses: outflows
SELECT coalesce(country, '') AS country, coalesce(region, '') AS region, coalesce(city, '') AS city,
       count(*) AS n_rows, sum(spend)::DECIMAL(28, 4) AS spend,
       count(DISTINCT household_id) AS n_households, count(DISTINCT tx_merchant) AS n_merchants
FROM outflows LEFT JOIN merchants ON merchant_id = tx_merchant
GROUP BY ALL
