-- uses: stored_rows hidden_repeat_purchases
WITH fullest AS (
    SELECT household_id, account, unique_hash, created, n_hidden
    FROM stored_rows JOIN hidden_repeat_purchases USING (household_id, account, unique_hash)
    GROUP BY household_id, account, unique_hash, created, n_hidden
    QUALIFY row_number() OVER (PARTITION BY household_id, account, unique_hash
                               ORDER BY count(*) DESC, created) = 1
), marked AS (
    SELECT *, (NOT is_live AND row_number() OVER (
                   PARTITION BY household_id, account, unique_hash, created, is_live
                   ORDER BY row_id, source_table) <= n_hidden) IS TRUE AS was_restored
    FROM stored_rows LEFT JOIN fullest USING (household_id, account, unique_hash, created)
)
SELECT source_table, row_id, household_id, account, unique_hash,
       if(was_restored, 'restored', tags) AS tags, was_restored
FROM marked
