-- uses: main_card_charges order_items
SELECT household_id, account AS source_account, row_id, short_hash, account, tx_date,
       description AS tx_merchant, -amount AS tx_amount, tx_category,
       if(tx_category = 'AMAZON', coalesce(product_name, note), note) AS tx_note, order_row_id
FROM main_card_charges
LEFT JOIN (SELECT *, total_owed AS amount FROM order_items) USING (household_id, utc_day, amount)
