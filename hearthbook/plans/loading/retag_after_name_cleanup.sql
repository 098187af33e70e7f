WITH cleaned AS (
    SELECT row_id, household_id, tags,
           trim(regexp_replace(description, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), ' ') AS tidy,
           tidy IS DISTINCT FROM description AS was_cleaned,
           if(was_cleaned,
              sha256('amexcc' || coalesce(floor(epoch(tx_date))::BIGINT::TEXT, 'None') || tidy
                     || coalesce(card_member, 'nan') || coalesce(account_no, 'nan')
                     || coalesce(regexp_replace(rtrim(amount::TEXT, '0'), '\.$', '.0'), 'None')),
              unique_hash) AS new_hash
    FROM card_rows
    WHERE account = 'amexcc'
)
SELECT row_id, household_id, tidy AS description, new_hash AS unique_hash,
       if(bool_or(was_cleaned) OVER copies
              AND row_id > min(row_id) FILTER (tags IS DISTINCT FROM 'duplicate') OVER copies,
          'duplicate', tags) AS tags,
       was_cleaned
FROM cleaned
WINDOW copies AS (PARTITION BY household_id, new_hash)
