-- uses: account_transactions
WITH printed AS (
    SELECT household_id, source_account, row_id, utc_time, balance,
           date_trunc('month', local_date) AS month
    FROM bank_rows JOIN account_transactions USING (household_id, row_id)
    WHERE source_account IN ('psecuch', 'psecudr', 'psecuxd', 'psecupe', 'chasemo')
      AND utc_time IS NOT NULL AND balance IS NOT NULL
), months AS (
    SELECT household_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM printed
    GROUP BY household_id
)
SELECT household_id, month_start,
       last(balance ORDER BY utc_time, row_id) FILTER (source_account = 'psecuch') AS psecuch,
       last(balance ORDER BY utc_time, row_id) FILTER (source_account = 'psecudr') AS psecudr,
       last(balance ORDER BY utc_time, row_id) FILTER (source_account = 'psecuxd') AS psecuxd,
       last(balance ORDER BY utc_time, row_id) FILTER (source_account = 'psecupe') AS psecupe,
       last(balance ORDER BY utc_time, row_id) FILTER (source_account = 'chasemo') AS chasemo,
       list_sum([psecuch, psecudr, psecuxd, psecupe, -chasemo])::DECIMAL(28, 4) AS net_worth
FROM months JOIN printed USING (household_id)
WHERE month <= month_start
GROUP BY household_id, month_start
