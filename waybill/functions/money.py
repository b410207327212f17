"""Exact monetary arithmetic. Amounts stay decimals end to end and are rounded only once, for reporting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,5)"
MONEY_TOTAL_TYPE = "decimal(38,5)"
SMALLEST_AMOUNT = Decimal("0.00001")

# Spark reduces the scale of a result whose precision could exceed 38, so totals are narrowed before arithmetic.
NARROW_TOTAL_TYPE = "decimal(30,5)"


def apply_share(total: Column, share: Column | Decimal) -> Column:
    """Multiply a total by ``share`` without losing decimal places."""
    return total.cast(NARROW_TOTAL_TYPE) * F.lit(share)


def to_money(amount: Column) -> Column:
    """Cast to ``MONEY_TYPE``, rounding half away from zero to five decimal places. Returns null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def to_money_total(amount: Column) -> Column:
    """Cast to the wider type used for report totals, rounding half away from zero to five decimal places."""
    return amount.cast(MONEY_TOTAL_TYPE)
