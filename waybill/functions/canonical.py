"""JSON canonicalization: serialize each value in one form so that equal records compare equal as strings.

This is the only text function implemented as a Python UDF. Spark's ``to_json`` cannot sort the keys of objects with
an unknown schema, and its variant type does not distinguish ``5`` from ``5.0``. Spark validates the input first, so
the UDF can assume it is well formed.
"""

from __future__ import annotations

import re
import sys
from json.decoder import scanstring
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.binding import bind_once
from waybill.functions.json_text import is_lenient_json_object

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[{}\[\]]|[\w.+-]++""")
_NUMBER = re.compile(r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?)0*(\d+))?")
_ESCAPE_OR_QUOTE = re.compile(r'\\.|"')
_QUOTE_REPLACEMENTS = {"\\'": "'", '"': '\\"'}

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Upper bound on the length of a Spark string.
_MAX_STRING_LENGTH = 2**31 - 1


def _parse_string(token: str) -> str:
    content = token[1:-1]
    if "\\" not in content:
        return content
    return scanstring(
        _ESCAPE_OR_QUOTE.sub(
            lambda match: _QUOTE_REPLACEMENTS.get(match[0], match[0]), content
        )
        + '"',
        0,
    )[0]


def _format_number(token: str) -> str:
    sign, integer_part, fraction, exponent_sign, exponent = _NUMBER.fullmatch(
        token
    ).groups("")
    if not fraction and not exponent:
        return "0" if integer_part == "0" else token
    digits = (integer_part + fraction).lstrip("0")
    if not digits:
        return "0.0"
    if float(exponent or 0) > _MAX_STRING_LENGTH:
        raise ValueError(
            f"The number {token[:40]} has no plain form that a string can hold"
        )
    decimal_pos = len(digits) - len(fraction) + int(exponent_sign + exponent or 0)
    padded = "0" * -decimal_pos + digits.ljust(decimal_pos, "0")
    decimal_pos = max(decimal_pos, 0)
    return (
        f"{sign}{padded[:decimal_pos] or '0'}.{padded[decimal_pos:].rstrip('0') or '0'}"
    )


def _canonicalize(text: str) -> bytes:
    """Canonicalize JSON text using a stack of open arrays and objects. An object's parts alternate keys and values."""
    stack, bracket, parts = [], "[", []
    for token in _TOKEN.findall(text):
        if token[0] in "\"'":
            is_key = bracket == "{" and len(parts) % 2 == 0
            parts.append(
                _parse_string(token)
                if is_key
                else encode_basestring(_parse_string(token))
            )
        elif token in "{[":
            stack.append((bracket, parts))
            bracket, parts = token, []
        elif token in "}]":
            if token == "}":
                members = dict(zip(parts[::2], parts[1::2]))
                parts = [
                    f"{encode_basestring(key)}: {members[key]}"
                    for key in sorted(members)
                ]
            serialized = bracket + ", ".join(parts) + token
            bracket, parts = stack.pop()
            parts.append(serialized)
        else:
            parts.append(token if token.isalpha() else _format_number(token))
    # Lone surrogates cannot be encoded as UTF-8, so they remain escaped.
    return parts[0].encode("utf-8", "backslashreplace")


def _canonicalize_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _canonicalize(text) for text in texts.to_pylist()], pa.string()
    )


def canonicalize_json_object(text: Column) -> Column:
    """Normalize a JSON object to sorted keys, double quotes, minimal escapes and numbers without exponents.

    Returns null for malformed input. A number whose expansion exceeds the maximum string length, such as
    ``1e9999999999``, raises an error that identifies the number.
    """
    valid_json = bind_once(
        text,
        lambda raw_json: F.when(
            is_lenient_json_object(raw_json), F.make_valid_utf8(raw_json)
        ),
    )
    return F.arrow_udf(_canonicalize_batch, "string")(valid_json)


def to_canonical_json(value: Column) -> Column:
    """Serialize a struct or map as canonical JSON, preserving nulls and truncating timestamps to seconds."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": _TIME_FORMAT,
        "timestampNTZFormat": _TIME_FORMAT,
    }
    return canonicalize_json_object(F.to_json(value, options))
