-- uses: all_transactions amexcc_view stored_rows
WITH later AS (
    SELECT account, row_id FROM stored_rows WHERE created >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT *,
       CASE WHEN (source_account, row_id) IN (SELECT (account, row_id) FROM later) THEN 'inserted'
            WHEN source_account = 'amexcc' AND row_id IN (
                SELECT row_id FROM amexcc_view
                WHERE order_row_id IN (SELECT row_id FROM later WHERE account = 'amazon')
            ) THEN 'rematched'
            ELSE 'kept' END AS merge_action
FROM all_transactions
