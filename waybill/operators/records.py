"""Parse JSON records into typed columns and report validation errors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import is_json_null, parse_object
from waybill.functions.values import ValueType
from waybill.operators.layout import with_columns_evaluated_once


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON ``key`` to a typed output ``column``."""

    key: str
    column: str
    type: ValueType


class ParseSteps(NamedTuple):
    """The column expressions added by each parsing step. Each step depends on the previous ones."""

    parsed: dict[str, Column]
    texts: dict[str, Column]
    typed: dict[str, Column]
    findings: dict[str, Column]


@dataclass(frozen=True)
class RecordSchema:
    """The fields to parse from a JSON record. Other keys are ignored."""

    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @cached_property
    def steps(self) -> ParseSteps:
        """The parsing expressions, cached because they take many JVM calls to build and every load and micro-batch uses them."""
        return _build_parse_steps(self)

    def only(self, *columns: str) -> RecordSchema:
        """Return a schema that parses and validates only the given columns."""
        return RecordSchema([field for field in self.fields if field.column in columns])


def problem(field_name: str, reason: Column | str) -> Column:
    """Build a validation error struct for the ``problems`` array."""
    return F.struct(
        F.lit(field_name).alias("field_name"), F.lit(reason).alias("problem")
    )


def parse_records(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse the JSON string ``object_value`` into one typed column per field, null where missing or invalid.

    Also adds ``is_valid``, which is true if all fields are valid, and ``problems``, an array of
    ``(field_name, problem)`` that is empty for a valid row. No rows are dropped. Each string is parsed once, in the JVM.
    """
    steps = schema.steps
    for step in (steps.parsed, steps.texts, steps.typed):
        df = with_columns_evaluated_once(df, step)
    return df.withColumns(steps.findings).drop(*steps.parsed, *steps.texts)


def _build_parse_steps(schema: RecordSchema) -> ParseSteps:
    parsed = F.col("_parsed")
    text_columns = {
        f"_{field.column}": field.type.text_of(parsed[field.key])
        for field in schema.fields
    }
    typed_columns = {
        field.column: field.type.convert(F.col(f"_{field.column}"))
        for field in schema.fields
    }

    def build_field_error(field: Field) -> Column:
        value = parsed[field.key]
        reason = F.when(value.isNull(), "missing").when(is_json_null(value), "null")
        for error_code, has_error in field.type.faults.items():
            reason = reason.when(has_error(F.col(f"_{field.column}")), error_code)
        return F.when(
            F.isnull(field.column), problem(field.key, reason.otherwise("bad_value"))
        )

    field_errors = F.array_compact(F.array(*map(build_field_error, schema.fields)))
    validation_columns = {
        "is_valid": ~F.array_contains(F.array(*map(F.isnull, schema.columns)), True),
        "problems": F.when(parsed.isNotNull(), field_errors).otherwise(
            F.array(problem("payload", "unreadable"))
        ),
    }
    keys = [field.key for field in schema.fields]
    return ParseSteps(
        {"_parsed": parse_object(F.col("object_value"), keys)},
        text_columns,
        typed_columns,
        validation_columns,
    )
