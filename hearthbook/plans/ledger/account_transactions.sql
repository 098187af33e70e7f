-- uses: amexcc_view card_account_views bank_account_views wallet_account_views mint_view amazon_view
-- The rows behind the ledger, with their own categories and their local dates.
SELECT *, tx_date AT TIME ZONE 'UTC' AS utc_time,
       (utc_time - to_hours(if(month(utc_time) BETWEEN 4 AND 10, 4, 5)))::DATE AS local_date
FROM (
    FROM amexcc_view
    UNION ALL BY NAME FROM card_account_views
    UNION ALL BY NAME FROM bank_account_views
    UNION ALL BY NAME FROM wallet_account_views
    UNION ALL BY NAME FROM mint_view
    UNION ALL BY NAME FROM amazon_view
)
