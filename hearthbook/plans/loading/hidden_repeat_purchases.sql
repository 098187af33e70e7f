-- uses: stored_rows
SELECT household_id, account, unique_hash, count(*) AS n_rows, count(DISTINCT created) AS n_loads,
       max(n_in_load) AS n_real, count(*) FILTER (is_live) AS n_live, n_real - n_live AS n_hidden,
       min(row_id) AS first_row_id
FROM (SELECT *, count(*) OVER (PARTITION BY household_id, account, unique_hash, created) AS n_in_load
      FROM stored_rows)
GROUP BY household_id, account, unique_hash
HAVING n_real >= 2 AND n_real > n_live
