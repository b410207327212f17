"""Structured Streaming jobs that incrementally update warehouse tables.

Payouts must reflect corrections however late they arrive, so these jobs use no watermarks. Unbounded state is stored
in warehouse tables, where each micro-batch reads only the keys it needs and rewrites only the affected partitions.
"""
