-- The main card's live rows, with their UTC day and their manual or own category.
SELECT card.* EXCLUDE (category),
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       (tx_date AT TIME ZONE 'UTC')::DATE AS utc_day,
       coalesce(merchants.category, card.category) AS tx_category
FROM card_rows AS card LEFT JOIN merchants ON merchant_id = description
WHERE account = 'amexcc' AND tags IS DISTINCT FROM 'duplicate'
