-- uses: enrichment_parse
-- Each merchant that has an answer, as its last answer would leave it.
SELECT merchant_id, answer.city, answer.region, answer.country, answer.phone_number, answer.url,
       category, tx_category, answer.gpt_category, reply_id,
       coalesce(merchants.city, merchants.region, merchants.country) IS NULL AS was_pending
FROM merchants JOIN enrichment_parse AS answer USING (merchant_id)
QUALIFY row_number() OVER (PARTITION BY merchant_id
                           ORDER BY received_at DESC, reply_id DESC, item_no DESC) = 1
