-- uses: cash_ledger
SELECT *, charges::DOUBLE / nullif(sum(charges) OVER members, 0)::DOUBLE AS charge_share,
       rank() OVER (members ORDER BY charges DESC)::INT AS member_rank
FROM (
    SELECT household_id, coalesce(card_member, '') AS card_member,
           date_trunc('month', cash_ledger.tx_date)::DATE AS month_start,
           count(*) FILTER (amount > 0) AS n_charges,
           sum(if(amount > 0, amount, 0))::DECIMAL(28, 4) AS charges,
           sum(if(amount < 0, -amount, 0))::DECIMAL(28, 4) AS credits
    FROM card_rows JOIN cash_ledger USING (household_id, row_id)
    WHERE source_account = 'amexcc' AND cash_ledger.tx_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
WINDOW members AS (PARTITION BY household_id, month_start)
