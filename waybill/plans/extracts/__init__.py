"""Extracts for downstream systems: key lookups, time windows, pagination and database exports."""
