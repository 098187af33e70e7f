SELECT *, trim(regexp_replace(merchant_id, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), ' ') AS tidy
FROM merchants
