-- uses: all_transactions amazon_digital_view
WITH names AS (
    SELECT unnest(string_split('amexcc chasecc citicc psecucc amexsv psecuch psecudr psecuxd '
                               || 'psecupe chasemo venmo paypal mint amazon amazon_digital', ' '))
           || '_view' AS view_name
    UNION ALL SELECT 'all_transactions'
), contents AS (
    SELECT source_account || '_view' AS view_name, * EXCLUDE (tx_date) FROM all_transactions
    UNION ALL SELECT 'amazon_digital_view', * EXCLUDE (tx_date) FROM amazon_digital_view
    UNION ALL SELECT 'all_transactions', * EXCLUDE (tx_date) FROM all_transactions
)
SELECT view_name, count(row_id) AS n_rows, count(DISTINCT household_id) AS n_households,
       count(DISTINCT tx_merchant) AS n_merchants, sum(tx_amount)::DECIMAL(28, 4) AS total_amount
FROM names LEFT JOIN contents USING (view_name)
GROUP BY view_name
