-- uses: record_identities
SELECT household_id, account, unique_hash,
       count(*) AS n_rows,
       count(DISTINCT identity) AS n_identities,
       arg_min(file_id, place) FILTER (identity != first_identity) AS file_id,
       arg_min(record_no, place) FILTER (identity != first_identity) AS record_no
FROM (
    SELECT *, row_number() OVER arrival AS place, first_value(identity) OVER arrival AS first_identity
    FROM record_identities
    WHERE missing_columns IS NULL
    WINDOW arrival AS (PARTITION BY household_id, account, unique_hash
                       ORDER BY arrived_at, file_id, record_no)
)
GROUP BY household_id, account, unique_hash
HAVING n_identities > 1
