-- uses: merchant_refresh
SELECT merchant_id, tx_category FROM merchant_refresh WHERE is_new
