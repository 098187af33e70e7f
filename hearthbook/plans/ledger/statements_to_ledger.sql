-- uses: ingest_statements dates_to_utc clean_amounts normalize_text
WITH records AS (
    SELECT *
    FROM ingest_statements
    LEFT JOIN (SELECT file_id, record_no, map_from_entries(list((column_name, instant))) AS d
               FROM dates_to_utc GROUP BY ALL) USING (file_id, record_no)
    LEFT JOIN (SELECT file_id, record_no, map_from_entries(list((column_name, amount))) AS n
               FROM (FROM clean_amounts
                     UNION ALL BY NAME
                     SELECT *, try_cast(regexp_extract(regexp_replace(raw_value, '[^0-9.-]', '', 'g'),
                                                       '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                                        AS DECIMAL(18, 4)) AS amount
                     FROM normalize_text)
               GROUP BY ALL) USING (file_id, record_no)
    LEFT JOIN (SELECT file_id, record_no, map_from_entries(list((column_name, clean_value))) AS t
               FROM normalize_text GROUP BY ALL) USING (file_id, record_no)
    WHERE tags = ''
), shaped AS (
    SELECT household_id, account AS source_account, file_id, record_no, unique_hash, t, unnest(CASE
        WHEN account = 'amexcc' THEN
            (d['Date'], t['Description'], -n['Amount'], t['Category'], t['Extended Details'])
        WHEN account = 'chasecc' THEN
            (d['Transaction Date'], t['Description'], n['Amount'], t['Category'], t['Memo'])
        WHEN account = 'citicc' THEN
            (d['Date'], t['Description'], -if(n['Debit'] != 0, n['Debit'], n['Credit']), NULL, NULL)
        WHEN account = 'psecucc' THEN
            (d['Date'], t['Transaction Description'], -(n['Principal'] + n['Interest'] + n['Fees']),
             t['Category'], t['Note'])
        WHEN account IN ('psecuch', 'psecudr', 'psecuxd', 'psecupe') THEN
            (d['Date'], t['Transaction Description'], n['Amount'], t['Category'], t['Note'])
        WHEN account = 'amexsv' THEN (d['Date'], t['Type'], n['Amount'], NULL, NULL)
        WHEN account = 'chasemo' THEN (d['Date'], t['Description'], n['Amount'], NULL, NULL)
        WHEN account = 'venmo' THEN
            (d['Datetime'],
             coalesce(CASE n['Amount (total)'] < 0 WHEN true THEN t['To'] WHEN false THEN t['From'] END,
                      t['Destination']),
             n['Amount (total)'], t['Type'], t['Note'])
        WHEN account = 'paypal' THEN
            (d['Date'], coalesce(t['Name'], t['Type']), n['Amount'], t['Type'], NULL)
        WHEN account = 'mint' THEN
            (d['Date'], t['Original Description'],
             if(t['Transaction Type'] = 'debit', -n['Amount'], n['Amount']), t['Category'],
             trim(concat(t['Description'], ', ' || nullif(t['Labels'], ''),
                         ', ' || nullif(t['Notes'], '')), ' '))
        WHEN account = 'amazon' THEN
            (d['Order Date'], t['Product Name'], n['Total Owed'], 'AMAZON',
             t['Purchase Order Number'] || ', ' || t['Order ID'])
    END::STRUCT(instant TIMESTAMPTZ, tx_merchant TEXT, tx_amount DECIMAL(18, 4), own_category TEXT,
                note TEXT))
    FROM records
    WHERE account IN ('amexcc', 'chasecc', 'citicc', 'psecucc', 'psecuch', 'psecudr', 'psecuxd',
                      'psecupe', 'amexsv', 'chasemo', 'venmo', 'paypal', 'mint', 'amazon')
), entries AS (
    SELECT *, instant AT TIME ZONE 'UTC' AS utc_time FROM shaped
), observed AS (
    SELECT tx_merchant, string_agg(DISTINCT own_category, ',' ORDER BY own_category) AS categories
    FROM entries ANTI JOIN merchants ON merchant_id = tx_merchant
    GROUP BY tx_merchant
)
SELECT e.household_id, e.source_account, e.file_id, e.record_no,
       left(e.unique_hash, 5) || '...' || right(e.unique_hash, 4) AS short_hash,
       CASE e.source_account WHEN 'mint' THEN e.t['Account Name']
                             WHEN 'psecupe' THEN 'psecuch'
                             ELSE e.source_account END AS account,
       (e.utc_time - to_hours(if(month(e.utc_time) BETWEEN 4 AND 10, 4, 5)))::DATE AS tx_date,
       e.tx_merchant, e.tx_amount,
       coalesce(category, merchants.tx_category, categories, e.own_category) AS tx_category,
       coalesce(if(coalesce(category, e.own_category) = 'AMAZON', item.tx_merchant, NULL),
                e.note) AS tx_note
FROM entries AS e
LEFT JOIN merchants ON merchant_id = e.tx_merchant
LEFT JOIN observed ON observed.tx_merchant = e.tx_merchant
LEFT JOIN (SELECT *, 'amexcc' AS paid_by FROM entries WHERE source_account = 'amazon') AS item
  ON item.paid_by = e.source_account AND item.household_id = e.household_id
 AND item.utc_time::DATE = e.utc_time::DATE AND item.tx_amount = -e.tx_amount
