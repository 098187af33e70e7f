-- uses: outflows
SELECT household_id, today AS tx_date, count(*) FILTER (past.tx_date = today) AS n_rows,
       (sum(spend) FILTER (past.tx_date = today))::DECIMAL(28, 4) AS day_spend,
       (sum(spend) FILTER (today - past.tx_date < 7))::DECIMAL(28, 4) AS spend_7d,
       sum(spend)::DECIMAL(28, 4) AS spend_30d
FROM (SELECT DISTINCT household_id, tx_date AS today FROM outflows)
JOIN outflows AS past USING (household_id)
WHERE today - past.tx_date BETWEEN 0 AND 29
GROUP BY household_id, today
