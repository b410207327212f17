"""Data quality: payload validation, constraint checks, and reconciliation between tables."""
