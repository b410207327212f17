"""Finance reports: breakdowns of the courier ledger and the restaurant settlements."""
