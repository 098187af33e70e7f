WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_name, to_name]) AS party, unnest([to_name, from_name]) AS partner
    FROM wallet_rows
    WHERE account = 'venmo' AND tags IS DISTINCT FROM 'duplicate' AND from_name != '' AND to_name != ''
), reach AS (
    SELECT party, party AS member FROM links
    UNION
    SELECT reach.party, partner FROM reach JOIN links ON links.party = member
)
SELECT party, min(member) AS circle_id, count(*) AS circle_size,
       (SELECT count(*) FROM links
        WHERE links.party = reach.party AND partner != links.party) AS n_partners
FROM reach
GROUP BY party
