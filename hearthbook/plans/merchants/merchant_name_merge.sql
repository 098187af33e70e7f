-- uses: tidy_merchants
SELECT tidy AS merchant_id,
       coalesce(arg_min(nullif(COLUMNS(* EXCLUDE (merchant_id, tidy, place)), ''), place),
                min(COLUMNS(* EXCLUDE (merchant_id, tidy, place)))),
       count(*) AS n_spellings
FROM (SELECT *, row_number() OVER (PARTITION BY tidy ORDER BY merchant_id != tidy, merchant_id) AS place
      FROM tidy_merchants)
GROUP BY tidy
