-- uses: answered_merchants
SELECT * EXCLUDE (reply_id, was_pending), true AS updated FROM answered_merchants
UNION ALL
SELECT *, false FROM merchants ANTI JOIN answered_merchants USING (merchant_id)
