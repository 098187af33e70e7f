-- uses: merchant_links
WITH RECURSIVE reach AS (
    SELECT merchant_id AS start_id, merchant_id FROM merchants
    UNION
    SELECT start_id, linked_id FROM reach JOIN merchant_links USING (merchant_id)
)
SELECT start_id AS merchant_id, min(reach.merchant_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY start_id
