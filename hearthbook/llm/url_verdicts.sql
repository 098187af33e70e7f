WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
),
parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
