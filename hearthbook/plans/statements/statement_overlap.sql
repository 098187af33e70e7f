-- uses: record_identities
WITH prints AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS n
    FROM (SELECT DISTINCT household_id, account, unique_hash, file_id, arrived_at
          FROM record_identities
          WHERE missing_columns IS NULL)
)
SELECT earlier.file_id AS earlier_file_id, later.file_id AS later_file_id, household_id, account,
       count(*) AS n_shared, earlier.n AS n_earlier, later.n AS n_later,
       count(*) = max(later.n) AS fully_repeated
FROM prints AS earlier JOIN prints AS later USING (household_id, account, unique_hash)
WHERE (earlier.arrived_at, earlier.file_id) < (later.arrived_at, later.file_id)
GROUP BY ALL
