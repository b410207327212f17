"""Value types for feed record fields, and their conversion to typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.json_text import get_number_text, string_text
from waybill.functions.money import MONEY_TYPE

# The feed's formats for timestamps and numeric strings.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


@dataclass(frozen=True)
class ValueType:
    """Parsing rules for a JSON value: ``text_of`` extracts its text, and ``convert`` casts it to the target type.

    Both return null for an invalid value. ``faults`` maps each validation error that is reported under its own name
    to a predicate on the text.
    """

    text_of: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    faults: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


def _extract_number_text(value: Column) -> Column:
    return F.coalesce(
        get_number_text(value),
        F.when(string_text(value).rlike(_PLAIN_NUMBER_PATTERN), string_text(value)),
    )


def _to_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _to_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number + 0.0)


def _to_rounded_decimal(text: Column, decimal_type: str) -> Column:
    """Cast numeric text to a decimal, rounding once, half away from zero. Returns null on overflow."""
    # An exponent can be out of range for a decimal cast even though the number is zero or underflows to zero.
    rounds_to_zero = (text.contains("e") | text.contains("E")) & (
        text.try_cast("double") == 0
    )
    return F.when(rounds_to_zero, "0").otherwise(text).try_cast(decimal_type)


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))


def _to_integer(text: Column) -> Column:
    """Round half to even. A number is a tie if its significant digits match those of ``abs(nearest) - 0.5``."""
    nearest = _to_rounded_decimal(text, "decimal(18,0)").cast("bigint")
    is_tie = _significant_digits(text) == _significant_digits(
        F.concat(F.abs(nearest) - 1, F.lit("5"))
    )
    return F.when(is_tie, nearest - nearest % 2).otherwise(nearest)


def _to_rating(text: Column) -> Column:
    # Fast path: nearly all ratings are a single digit and need no decimal arithmetic.
    rating = F.when(F.length(text) == 1, text.try_cast("int")).otherwise(
        _to_integer(text).try_cast("int")
    )
    return F.when(rating > 0, rating)


def _is_not_positive(text: Column) -> Column:
    return F.coalesce(_to_integer(text) <= 0, text.startswith("-"))


# A JSON string, unchanged. Numbers are not coerced to strings.
TEXT = ValueType(string_text, lambda text: text)

# A valid timestamp with a space or T separator, up to six fractional digits and no time zone.
TIME = ValueType(string_text, _to_timestamp)

# JSON numbers, or numeric strings without an exponent. Amounts are rounded half away from zero to five decimal
# places. Ratings are rounded half to even and must then be a positive int.
NUMBER = ValueType(_extract_number_text, _to_finite_double)
AMOUNT = ValueType(
    _extract_number_text, lambda text: _to_rounded_decimal(text, MONEY_TYPE)
)
RATING = ValueType(
    _extract_number_text, _to_rating, faults={"not_positive": _is_not_positive}
)
