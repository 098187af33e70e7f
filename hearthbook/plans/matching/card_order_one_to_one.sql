-- uses: main_card_charges order_items
WITH items AS (
    SELECT *, total_owed AS amount,
           row_number() OVER (PARTITION BY household_id, utc_day, total_owed
                              ORDER BY ordered_at, order_row_id) AS turn
    FROM order_items
), charges AS (
    SELECT *, row_number() OVER (PARTITION BY household_id, utc_day, amount
                                 ORDER BY tx_date, row_id) AS turn
    FROM main_card_charges
)
SELECT order_row_id, household_id, utc_day, amount, product_name, row_id AS card_row_id
FROM items LEFT JOIN charges USING (household_id, utc_day, amount, turn)
