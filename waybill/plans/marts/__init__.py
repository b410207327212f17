"""Data marts for monthly courier payouts and daily restaurant settlements."""
