"""Default reporting period for the predefined queries: the June 2024 month-end close."""

from __future__ import annotations

from datetime import date, datetime, timedelta

AS_OF = datetime(2024, 7, 1)

RELOAD_FIRST_DAY = date(2024, 6, 3)
RELOAD_LAST_DAY = date(2024, 6, 16)

DAILY_RUNS = tuple(datetime(2024, 5, 21) + timedelta(days=day) for day in range(42))
WEEKLY_SNAPSHOTS = tuple(
    datetime(2024, 5, 27) + timedelta(weeks=week) for week in range(6)
)

SCORING_START = datetime(2024, 4, 1)
FORECAST_START = date(2024, 6, 17)
