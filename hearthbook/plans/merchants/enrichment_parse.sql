-- uses: usable_replies
SELECT reply_id, item_no::INT AS item_no, received_at, item[1] AS merchant_id, item[2] AS city,
       item[3] AS region, item[4] AS country, item[5] AS phone_number, item[6] AS url,
       item[7] AS gpt_category
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM usable_replies)
