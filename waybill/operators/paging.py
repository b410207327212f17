"""Offset-based pagination over a sorted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.running import with_row_numbers

_DIRECTIONS = {"asc": F.asc, "desc": F.desc}

# Pages up to this row use a per-task top-N. Beyond it, those rows would overload the single task that merges them.
_MAX_SHALLOW_PAGE_ROW = 10_000


def get_sorted_page(
    df: DataFrame,
    sort_column: str,
    direction: str,
    tiebreaker: str,
    limit: int,
    offset: int,
) -> DataFrame:
    """Return ``limit`` rows after the first ``offset``, with their global position in ``row_no``.

    The unique ``tiebreaker`` column, sorted in the same direction, gives a total order, so consecutive pages neither
    repeat nor skip rows. Shallow pages avoid shuffling the table; deep pages require numbering all rows.
    """
    if direction not in _DIRECTIONS:
        raise ValueError(
            f"direction must be one of {list(_DIRECTIONS)}, not {direction!r}"
        )
    sort_columns = list(dict.fromkeys([sort_column, tiebreaker]))
    if offset + limit > _MAX_SHALLOW_PAGE_ROW:
        row_no = (
            F.col("_place") if direction == "asc" else df.count() + 1 - F.col("_place")
        )
        page_df = with_row_numbers(df, sort_columns, "_place").filter(
            row_no.between(offset + 1, offset + limit)
        )
    else:
        sort_exprs = [_DIRECTIONS[direction](column) for column in sort_columns]
        page_df = df.orderBy(*sort_exprs).offset(offset).limit(limit)
        # This unpartitioned window only covers a single page.
        row_no = (
            F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint") + offset
        )
    return page_df.select(row_no.alias("row_no"), *df.columns)
