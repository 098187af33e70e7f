WITH files AS (
    SELECT file_id, regexp_extract(file_path, '(?s)^(.*)/', 1) AS account,
           regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS text
    FROM statement_files
    WHERE file_path LIKE '%/%' AND file_path ILIKE '%.csv'
), tokenised AS (
    -- A token is a cell with the comma or line end that follows it.
    SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?[,\r\n]') AS tokens
    FROM files
), tokens AS (
    SELECT file_id, account, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM tokenised
    WHERE array_to_string(tokens, '') = text
), cells AS (
    SELECT file_id, account, token_no,
           regexp_replace(token, '[,\r\n]$', '') AS written,
           regexp_extract(written, '(?s)^"((?:[^"]|"")*)"(.*)$', ['inside', 'rest']) AS quoted,
           if(written LIKE '"%', replace(quoted['inside'], '""', '"') || quoted['rest'], written) AS cell,
           count(*) FILTER (token NOT LIKE '%,') OVER (
               PARTITION BY file_id ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), records AS (
    SELECT file_id, account,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INT AS record_no,
           list(if(cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
                            '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                            '1.#QNAN', '-1.#QNAN'), NULL, cell) ORDER BY token_no) AS cells
    FROM cells
    GROUP BY file_id, account, line_no
    HAVING count(*) > 1 OR NOT bool_and(regexp_full_match(written, '[ \t]*'))
), widths AS (
    SELECT file_id, max(len(cells)) AS width
    FROM records
    GROUP BY file_id
    HAVING max(len(cells)) = arg_min(len(cells), record_no)
)
SELECT file_id, record_no, account, list_resize(cells, width) AS cells
FROM records JOIN widths USING (file_id)
