SELECT source_table, row_id, household_id, account, unique_hash, tags, created, tx_date,
       tags IS DISTINCT FROM 'duplicate' AS is_live
FROM (
    SELECT *, 'card_rows' AS source_table FROM card_rows
    UNION ALL BY NAME SELECT *, 'bank_rows' AS source_table FROM bank_rows
    UNION ALL BY NAME SELECT *, 'wallet_rows' AS source_table FROM wallet_rows
    UNION ALL BY NAME SELECT *, 'aggregator_rows' AS source_table FROM aggregator_rows
    UNION ALL BY NAME SELECT *, 'order_rows' AS source_table FROM order_rows
    UNION ALL BY NAME SELECT *, 'digital_rows' AS source_table FROM digital_rows
)
