"""Branch, account and customer reports, and ledger reconciliations."""
