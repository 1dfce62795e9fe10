"""DataFrame → DataFrame operators: change netting, merges, checks, reconciliation, watermarks and reports."""
