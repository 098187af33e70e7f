"""Account view and ledger queries."""
