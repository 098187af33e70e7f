-- uses: tidy_merchants
-- All pairs of merchants that share a name, phone number or web address.
WITH traits AS (
    SELECT merchant_id, unnest([1, 2, 3]) AS kind,
           unnest([lower(tidy), regexp_replace(phone_number, '[^0-9]', '', 'g'), lower(url)]) AS trait
    FROM tidy_merchants
)
SELECT DISTINCT one.merchant_id, other.merchant_id AS linked_id
FROM traits AS one JOIN traits AS other USING (kind, trait)
WHERE trait != ''
