"""Record matching for orders and charges, refunds, transfers and payers."""
