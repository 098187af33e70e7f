-- uses: answered_merchants
SELECT * EXCLUDE (reply_id, was_pending), 'enriched' AS outcome
FROM answered_merchants
WHERE was_pending
UNION ALL
SELECT *, if(coalesce(city, region, country) IS NULL, 'unanswered', 'not_pending')
FROM merchants
WHERE merchant_id NOT IN (SELECT merchant_id FROM answered_merchants WHERE was_pending)
