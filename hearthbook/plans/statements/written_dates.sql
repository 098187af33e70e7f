-- uses: statement_cells
-- Each date cell with the wall-clock time and the offset that it states.
WITH matched AS (
    SELECT *, trim(raw_value, ' ') AS text,
           regexp_extract(text, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.\d{1,6})?'
                                || '(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
                          ['y', 'm', 'd', 'h', 'mi', 's', 'zone']) AS iso,
           regexp_extract(
               CASE WHEN regexp_full_match(text, '\d\d?:\d\d:\d\d') THEN '1/1/1970 ' || text
                    ELSE regexp_replace(text, '^(\d+/\d+/)(\d\d)$', '\120\2') END,
               '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS us
    FROM statement_cells
    WHERE declared_type = 'DATETIME' AND raw_value IS NOT NULL
), fields AS (
    SELECT *, ('0' || iso.y || us.y)::INT AS y, ('0' || iso.m || us.m)::INT AS m,
           ('0' || iso.d || us.d)::INT AS d, ('0' || iso.h || us.h)::INT AS h,
           ('0' || iso.mi || us.mi)::INT AS mi, ('0' || iso.s || us.s)::INT AS s
    FROM matched
)
SELECT file_id, record_no, column_name, account, raw_value,
       if(y BETWEEN 1678 AND 2261 AND h < 24 AND mi < 60 AND s < 60,
          try(make_timestamp(y, m, d, h, mi, s)), NULL) AS wall,
       CASE WHEN iso.zone = 'Z' THEN 0
            WHEN iso.zone != '' THEN
                (iso.zone[1] || '1')::INT * (iso.zone[2:3]::INT * 60 + iso.zone[5:6]::INT)
       END AS offset_minutes
FROM fields
