-- uses: main_card_charges order_items
SELECT card.household_id, row_id, short_hash, account, tx_date, description AS tx_merchant,
       -amount AS tx_amount, tx_category, order_row_id, product_name AS product,
       card.utc_day AS card_date, item.utc_day AS order_date,
       -amount AS card_amount, total_owed AS order_amount,
       if(tx_category = 'AMAZON', note || ' - ' || product_name, note) AS tx_note
FROM main_card_charges AS card
LEFT JOIN order_items AS item
  ON item.household_id = card.household_id AND item.utc_day = card.utc_day AND total_owed = -amount
WHERE description = 'ZORVANA MARKETPLACE NA'
