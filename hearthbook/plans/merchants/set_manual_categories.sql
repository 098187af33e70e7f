-- uses: account_transactions merchant_refresh order_items
WITH labelled AS (
    SELECT merchant_id AS tx_merchant, coalesce(category, tx_category) AS merchant_category,
           CASE WHEN contains(lower(merchant_id), 'zorvana') THEN 'AMAZON'
                WHEN contains(lower(merchant_id), 'payroll') THEN 'Wages'
                WHEN contains(lower(merchant_id), 'café') THEN 'Dining'
                WHEN contains(lower(merchant_id), 'parking') THEN 'Transit' END AS new_category
    FROM merchant_refresh
    WHERE coalesce(category, '') = '' AND new_category IS NOT NULL
)
SELECT own.household_id, source_account, row_id, short_hash, account, local_date AS tx_date,
       tx_merchant, tx_amount, new_category AS tx_category,
       if(new_category = 'AMAZON', coalesce(product_name, own_note), own_note) AS tx_note,
       coalesce(merchant_category, own.tx_category) AS old_category
FROM (
    SELECT t.*, if(source_account = 'amexcc', card.note, tx_note) AS own_note
    FROM account_transactions AS t LEFT JOIN card_rows AS card USING (row_id)
) AS own
JOIN labelled USING (tx_merchant)
LEFT JOIN order_items USING (order_row_id)
