-- The replies that are an array of objects whose known keys hold strings. Each item is
-- the list of its seven values; of a repeated key, the last counts.
WITH parsed AS (
    SELECT DISTINCT *, try(reply_text::JSON::JSON[]) AS objects
    FROM provider_replies
    WHERE starts_with(reply_text, '[') AND ends_with(reply_text, ']')
      -- DuckDB would also accept trailing commas, NaN and Infinity.
      AND NOT regexp_matches(regexp_replace(reply_text, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             '(?i),\s*[\]}]|nan|inf')
), keyed AS (
    SELECT *, list_transform(objects, lambda item: list_transform(
        ['merchant', 'city', 'region', 'country', 'phone_number', 'URL', 'gpt_category'],
        lambda name: coalesce(
            list_reverse(json_extract(item, '$.*'))[list_position(list_reverse(json_keys(item)), name)],
            '""'::JSON))) AS items
    FROM parsed
    WHERE len(list_filter(objects, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
)
SELECT reply_id, request_id, received_at, requested,
       list_transform(items, lambda item: list_transform(item, lambda text: regexp_replace(
           text ->> '$', '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'))) AS items
FROM keyed
WHERE len(list_filter(flatten(items), lambda text: json_type(text) != 'VARCHAR')) = 0
