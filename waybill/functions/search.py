"""Bucketing of column values by binary search over fixed boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.binding import bind_once


def search_sorted(
    value: Column, boundaries: Sequence[object], kind: str = "bigint"
) -> Column:
    """Return the number of ``boundaries``, of SQL type ``kind``, that are less than or equal to ``value``.

    Uses binary search over one array literal, so thousands of boundaries need about a dozen comparisons per row.
    """
    boundaries_json = json.dumps(list(boundaries), default=datetime.isoformat)
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), f"array<{kind}>")
    )
    steps = F.lit(
        [2**bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(pos: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_boundaries, pos + step - 1) <= target, pos + step
            ).otherwise(pos)

        return F.aggregate(steps, F.lit(0), advance)

    # Making the result non-nullable lets the optimizer fold null checks without running the search.
    return F.coalesce(bind_once(value, binary_search), F.lit(0))
