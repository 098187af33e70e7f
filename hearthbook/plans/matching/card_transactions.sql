-- uses: cash_ledger
SELECT * FROM cash_ledger WHERE source_account IN ('amexcc', 'chasecc', 'citicc', 'psecucc')
