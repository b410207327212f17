"""The staging layer: fetching the feeds, landing their records in raw logs, and loading flat staging tables."""
