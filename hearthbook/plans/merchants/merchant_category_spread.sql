-- uses: merchant_links
WITH RECURSIVE reach (merchant_id, from_merchant_id, category, hops)
USING KEY (merchant_id, from_merchant_id) AS (
    SELECT merchant_id, merchant_id, category, 0 FROM merchants WHERE category != ''
    UNION ALL
    SELECT DISTINCT linked_id, step.from_merchant_id, step.category, step.hops + 1
    FROM reach AS step
    JOIN merchant_links USING (merchant_id)
    ANTI JOIN recurring.reach AS known
      ON known.merchant_id = linked_id AND known.from_merchant_id = step.from_merchant_id
)
SELECT merchant_id, category, from_merchant_id, hops
FROM reach
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY hops, from_merchant_id) = 1
