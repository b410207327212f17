"""Exact and approximate courier activity metrics: totals, ratings, shifts, concurrency and delivery times."""
