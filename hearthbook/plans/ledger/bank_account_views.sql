SELECT household_id, b.account AS source_account, row_id,
       left(unique_hash, 5) || '...' || right(unique_hash, 4) AS short_hash,
       if(b.account = 'psecupe', 'psecuch', b.account) AS account,
       tx_date, description AS tx_merchant, amount AS tx_amount,
       if(b.account LIKE 'psecu%', category, NULL) AS tx_category,
       if(b.account LIKE 'psecu%', note, NULL) AS tx_note
FROM bank_rows AS b
WHERE b.account IN ('psecuch', 'psecudr', 'psecuxd', 'psecupe', 'amexsv', 'chasemo')
  AND tags IS DISTINCT FROM 'duplicate'
