"""Strict, lossless JSON parsing built on Spark's native parser.

By default, ``from_json`` converts numbers through a double, cannot distinguish ``"5"`` from ``5`` or a null from a
missing key, and ignores trailing content after the first value. To avoid this, values are *tagged* before parsing.
Each number or literal becomes a string holding its source text prefixed with a tag. The rare string that could be
mistaken for a tagged value, an object or an array gets a second tag. The tagged text is then wrapped in an array and
followed by a sentinel, which is the second and last element only if the input was exactly one complete value. The
sentinel uses a third tag, so no input can forge it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from waybill.functions.binding import bind_once

_TAG = "~"
_STRING_TAG = f"{_TAG}s"
_BARE_TAG = f"{_TAG}b"
_END_TAG = f"{_TAG}e"

_SENTINEL_KEY = "end"
_SENTINEL = f'{{"{_SENTINEL_KEY}": "{_END_TAG}"}}'
_SENTINEL_FIELD = StructField(_SENTINEL_KEY, StringType())

# Possessive quantifiers prevent backtracking, so matching takes linear time. The first alternative in each string
# pattern is a fast path for strings with no escaped quotes.
_DOUBLE, _SINGLE = (
    rf"{quote}(?>[^{quote}]*+(?<!\\)|(?:[^{quote}\\]++|\\.)*+){quote}"
    for quote in "\"'"
)
_AMBIGUOUS_START = rf"""["'][{_TAG}{{\[\\]"""
_AMBIGUOUS_VALUE = rf"(?={_AMBIGUOUS_START})(?:{_DOUBLE}|{_SINGLE})(?!\s*+:)"
_UP_TO_AMBIGUOUS_VALUE = rf"""(?s)\G((?:[^"']++|(?!{_AMBIGUOUS_VALUE})(?:{_DOUBLE}|{_SINGLE}))*+(["']))((?:\\.|(?!\2).)*+\2)"""
_BARE_VALUE = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
_UP_TO_BARE_VALUE = rf"(?s)\G((?:{_DOUBLE}|: |, |{_SINGLE}|[\s:,{{}}\[\]])*+)({_BARE_VALUE})(?=\s*+[,}}\]])"
_UP_TO_BRACE = rf'(?s)\G(?:{_DOUBLE}|[^{{}}"]++)*+[{{}}]'


def _parse_tagged_json(
    text: Column, element_type: DataType, sentinel: str, single_quotes: bool
) -> Column:
    strings_tagged = F.regexp_replace(
        text, _UP_TO_AMBIGUOUS_VALUE, f"$1{_STRING_TAG}$3"
    )
    tagged = F.when(text.rlike(_AMBIGUOUS_START), strings_tagged).otherwise(text)
    tagged = F.regexp_replace(tagged, _UP_TO_BARE_VALUE, f'$1"{_BARE_TAG}$2"')
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f",{sentinel}]")),
        ArrayType(element_type),
        options,
    )


def parse_object(
    text: Column, keys: Iterable[str], single_quotes: bool = True
) -> Column:
    """Parse JSON text into a struct with the last value of each key, or null unless it is exactly one object.

    A field is null only if its key is missing. Decode fields with ``string_text``, ``get_number_text`` and
    ``is_json_null``.
    """

    def extract_single_object(parsed: Column) -> Column:
        return F.when(
            (F.array_size(parsed) == 2) & (F.get(parsed, 1)[_SENTINEL_KEY] == _END_TAG),
            F.get(parsed, 0),
        )

    schema = StructType(
        [
            StructField(key, StringType())
            for key in dict.fromkeys([*keys, _SENTINEL_KEY])
        ]
    )
    return bind_once(
        _parse_tagged_json(text, schema, _SENTINEL, single_quotes),
        extract_single_object,
    )


def string_text(value: Column) -> Column:
    """Return the content of a JSON string value, or null for other types."""
    is_plain = ~(value.startswith(_TAG) | value.startswith("{") | value.startswith("["))
    return F.when(is_plain, value).when(
        value.startswith(_STRING_TAG), _strip_tag(value)
    )


def get_number_text(value: Column) -> Column:
    """Return the exact source text of a JSON number, or null for other types."""
    literals = [_BARE_TAG + literal for literal in ("true", "false", "null")]
    return F.when(
        value.startswith(_BARE_TAG) & ~value.isin(literals), _strip_tag(value)
    )


def is_json_null(value: Column) -> Column:
    return value == f"{_BARE_TAG}null"


def _strip_tag(value: Column) -> Column:
    return F.substr(value, F.lit(len(_BARE_TAG) + 1))


def is_lenient_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, allowing single-quoted strings."""
    return parse_object(text, []).isNotNull()


def is_strict_json_object(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON object."""
    return parse_object(text, [], single_quotes=False).isNotNull()


def count_objects(text: Column) -> Column:
    """Return the length of a standard JSON array containing only objects, or null for any other input."""

    def count_elements(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        sentinel = F.get(F.get(parsed, 1), 0)[_SENTINEL_KEY]
        is_complete = (F.array_size(parsed) == 2) & (sentinel == _END_TAG)
        return F.when(
            is_complete & F.forall(elements, lambda element: element.isNotNull()),
            F.array_size(elements),
        )

    return bind_once(
        _parse_tagged_json(
            text,
            ArrayType(StructType([_SENTINEL_FIELD])),
            f"[{_SENTINEL}]",
            single_quotes=False,
        ),
        count_elements,
    )


def split_objects(text: Column) -> Column:
    """Split a JSON array accepted by ``count_objects`` into the exact source text of each object.

    The text is split after every brace outside a string. Top-level objects start and end where the opening and
    closing braces balance.
    """

    def assemble_objects(segments: Column) -> Column:
        def find_top_level_braces(brace: str, offset: int) -> Column:
            positions = F.array_compact(
                F.transform(
                    segments, lambda segment, pos: F.when(segment.endswith(brace), pos)
                )
            )
            return F.filter(
                positions, lambda pos, brace_index: pos == 2 * brace_index + offset
            )

        def join_segments(open_pos: Column, close_pos: Column) -> Column:
            return F.concat_ws(
                "", F.lit("{"), F.slice(segments, open_pos + 2, close_pos - open_pos)
            )

        return F.zip_with(
            find_top_level_braces("{", 0), find_top_level_braces("}", 1), join_segments
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_UP_TO_BRACE), 0), assemble_objects
    )


def replace_single_quotes(text: Column) -> Column:
    """Replace every single quote with a double quote, including apostrophes inside values."""
    return F.replace(text, F.lit("'"), F.lit('"'))
