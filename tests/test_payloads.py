"""Test payload parsing against a pure-Python reference implementation. All malformed payloads are synthetic."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import make_delivery_record, frame, log_rows, collect_sorted_tuples
from waybill.functions.canonical import canonicalize_json_object, to_canonical_json
from waybill.plans.quality.checks import find_payload_errors, check_quote_swap
from waybill.sources import payloads
from waybill.tables import RAW_DELIVERIES

VALID_PAYLOAD = json.dumps(make_delivery_record())

# Raw JSON fragments to substitute for each key's value.
FIELD_VALUES = {
    "delivery_id": [
        '""',
        '" d "',
        '"123"',
        "123",
        "true",
        "null",
        '["d"]',
        '{"a": 1}',
        '"\\u0416\\n"',
        "'it\\'s'",
    ],
    "order_id": [
        '"{}"',
        "'[\"a\"]'",
        '"~b5"',
        '"~s"',
        '"~bnull"',
        '"\\u007b\\""',
        '"a\\\\"',
        '"a\\"{"',
        "{}",
    ],
    "order_ts": [
        '"2024-02-29T23:59:59.123456"',
        '"2023-02-29 10:00:00"',
        '"2024-01-01 24:00:00"',
        '"2024-01-01 10:00:60"',
        '"2024-01-01 10:00:00.1234567"',
        '"2024-01-01 10:00:00Z"',
        '"2024-01-01 10:00:00\\n"',
        '"2024-01-01 10:00"',
        '"2024-1-1 10:00:00"',
        '"0000-01-01 10:00:00"',
        '"0001-01-02 00:00:00"',
        "1700000000",
    ],
    "rate": [
        *'0.5 0.51 1.5 2.5 "4.5" -0 -1e30 2147483647.4 2147483647.5 5e0 "5e0" true'.split(),
        *'0.5000000000000000000000000001 25e-1 0.0105E3 "+03.50" -1.5 1e-999999 1e999999'.split(),
        "2.5" + "0" * 60 + "1",
        '{"a": 1, "a": 2}',
    ],
    "sum": [
        "10.123455",
        "-10.123455",
        "0.0000001",
        "99999999999999.99999",
        "99999999999999.999995",
        "1.5e3",
        "1e400",
        "0e400",
        "1.234567890123456789e13",
        "9.999999999999999999e13",
        "0.000004" + "9" * 40,
        "0." + "3" * 1500,
        '{"a": 1, "a": 2}',
        '"007.5"',
        '" 5"',
        '"1 200,50"',
        '"NaN"',
        "NaN",
        "01",
        "None",
    ],
}
EDGE_CASE_PAYLOADS = [
    "",
    "null",
    "\x1f".join(['"', *map(str, make_delivery_record().values())]),
    "{}",
    f"[{VALID_PAYLOAD}]",
    f" \n{VALID_PAYLOAD}\t",
    f"{VALID_PAYLOAD} x",
    f"{VALID_PAYLOAD}]",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}]",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + ',{"waybill: end of text":"yes"}] junk',
    *(
        f'{VALID_PAYLOAD},{{"end": {value}}}] junk'
        for value in ('"~e"', "'~e'", '"\\u007ee"')
    ),
    "{1: 2}",
    "{null: 2}",
    VALID_PAYLOAD[:-1] + ', "serial": ' + "7" * 1001 + "}",
    VALID_PAYLOAD[:-1] + ",}",
    VALID_PAYLOAD[:-1] + ', "note": "\\xa0"}',
    VALID_PAYLOAD[:-1] + ', "more": {"rate": 0, "a": 1, "a": 2}}',
    VALID_PAYLOAD.replace("delivery_id", "Delivery_ID"),
    VALID_PAYLOAD.replace("rate", "\\u0072ate"),
    repr(make_delivery_record(address="O'Neil's")),
]


def generate_mutated_payloads(count: int) -> list[str]:
    rng = Random(0)
    mutated_payloads = []
    for _ in range(count):
        payload = rng.choice([VALID_PAYLOAD, repr(make_delivery_record())])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload))
            payload = (
                payload[:position]
                + rng.choice([*"{}[]\"',:\\ 0.-eTx\t", ""])
                + payload[position + rng.randint(0, 2) :]
            )
        mutated_payloads.append(payload)
    return mutated_payloads


FIELD_CASES = [(key, value) for key, values in FIELD_VALUES.items() for value in values]
REPLACED_VALUE_PAYLOADS = [
    json.dumps(make_delivery_record(**{key: "?"})).replace('"?"', value)
    for key, value in FIELD_CASES
]
DUPLICATE_KEY_PAYLOADS = [
    f'{VALID_PAYLOAD[:-1]}, "{key}": {value}}}' for key, value in FIELD_CASES
]
ALL_PAYLOADS = [
    VALID_PAYLOAD,
    *REPLACED_VALUE_PAYLOADS,
    *DUPLICATE_KEY_PAYLOADS,
    *EDGE_CASE_PAYLOADS,
    *generate_mutated_payloads(4000),
]


def parse_strict_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_lenient_object(text: str) -> dict | None:
    output, open_quote, chars = [], None, iter(text)
    for char in chars:
        if open_quote and char == "\\":
            escaped = next(chars, "")
            output.append("'" if escaped == "'" else char + escaped)
        elif char == open_quote or (not open_quote and char in "'\""):
            open_quote = None if open_quote else char
            output.append('"')
        else:
            output.append('\\"' if char == '"' else char)
    return parse_strict_object("".join(output))


def typed(key: str, value):
    """Cast the value to its column's type, or raise ValueError with the validation error code."""
    if value is None:
        raise ValueError("null")
    is_string = isinstance(value, str)
    if key.endswith("_id") and is_string:
        return value
    if (
        key.endswith("_ts")
        and is_string
        and re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value)
    ):
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            raise ValueError("bad_value") from None
    is_number = (
        re.fullmatch(r"[+-]?\d+(\.\d+)?", value)
        if is_string
        else type(value) in (int, Decimal)
    )
    if key == "rate" and is_number:
        rating = Decimal(value).to_integral_value(ROUND_HALF_EVEN)
        if rating <= 0:
            raise ValueError("not_positive")
        if rating < 2**31:
            return int(rating)
    if (
        key.endswith("sum")
        and is_number
        and abs(Decimal(value)) < Decimal("99999999999999.999995")
    ):
        return Decimal(value).quantize(Decimal("0.00001"), ROUND_HALF_UP)
    raise ValueError("bad_value")


def reference_parse_payload(text: str) -> tuple[list, list]:
    record = parse_lenient_object(text)
    if record is None:
        return [], [("payload", "unreadable")]
    values, errors = [], []
    for key in (field.key for field in payloads.DELIVERY_RECORD.fields):
        try:
            values.append(typed(key, record[key]))
        except KeyError:
            errors.append((key, "missing"))
        except ValueError as error:
            errors.append((key, str(error)))
    return values, errors


@pytest.fixture(scope="module")
def log(spark):
    return frame(spark, RAW_DELIVERIES, log_rows(*ALL_PAYLOADS))


def test_parsed_values_and_errors_match_reference_parser(log):
    for row in payloads.parse_log(log, payloads.DELIVERY_RECORD).toArrow().to_pylist():
        expected_values, expected_errors = reference_parse_payload(row["object_value"])
        assert [
            tuple(error.values()) for error in row["problems"]
        ] == expected_errors, row["object_value"]
        assert row["is_valid"] == (not expected_errors)
        if not expected_errors:
            assert [
                row[field.column] for field in payloads.DELIVERY_RECORD.fields
            ] == expected_values, row["object_value"]


def test_detects_strict_json_before_and_after_quote_swap(log):
    for row in check_quote_swap(log).collect():
        payload = ALL_PAYLOADS[row.id - 1]
        assert row.repaired_value == payload.replace("'", '"')
        assert row.json_before == (parse_strict_object(payload) is not None), payload
        assert row.json_after == (
            parse_strict_object(row.repaired_value) is not None
        ), payload


def test_reports_courier_payload_errors(spark):
    courier_payloads = [
        "{'_id': 'a', 'name': 'Анна'}",
        "{'_id': 'b', 'name': \"O'Neil\"}",
        "{'_id': 'c', 'name': None}",
    ]
    courier_payloads += [
        "{'_id': 'd'}",
        '{"_id": 5, "name": null}',
        '{"_id": null, "_id": "", "name": "", "more": 1}',
    ]
    assert collect_sorted_tuples(
        find_payload_errors(
            frame(spark, RAW_DELIVERIES, log_rows(*courier_payloads)),
            payloads.COURIER_RECORD,
        )
    ) == [
        (3, "payload", "unreadable"),
        (4, "name", "missing"),
        (5, "_id", "bad_value"),
        (5, "name", "null"),
    ]


def test_default_applies_only_to_missing_amounts(spark):
    record_without_tip = {
        key: value for key, value in make_delivery_record().items() if key != "tip_sum"
    }
    rows = log_rows(
        make_delivery_record(),
        record_without_tip,
        make_delivery_record(tip_sum=None),
        record_without_tip | {"sum": "much"},
        "junk",
    )
    rows += log_rows(VALID_PAYLOAD.replace("1000", '{"a": 1, "a": 2}'), first_id=6)
    defaulted_df = payloads.parse_deliveries_with_default_amounts(
        frame(spark, RAW_DELIVERIES, rows)
    )
    assert collect_sorted_tuples(
        defaulted_df, "id", "tip_sum", "sum_defaulted", "tip_defaulted"
    ) == [
        (1, 0, False, False),
        (2, 0, False, True),
    ]


def test_canonicalization_preserves_value_and_is_idempotent(log):
    canonical_col = canonicalize_json_object(F.col("object_value"))
    for payload, canonical, recanonicalized in log.select(
        "object_value", canonical_col, canonicalize_json_object(canonical_col)
    ).collect():
        assert (canonical and parse_strict_object(canonical)) == parse_lenient_object(
            payload
        ), payload
        assert recanonicalized == canonical


def test_canonical_json_formatting(spark):
    expected = {
        "{'b':[3,{'z':null,'_a':true}],'a':'it\\'s \"so\"'}": (
            '{"a": "it\'s \\"so\\"", "b": [3, {"_a": true, "z": null}]}'
        ),
        '{"n": [5, 5.0, 1.50, 1e2, 1E-7, "1.50"]}': '{"n": [5, 5.0, 1.5, 100.0, 0.0000001, "1.50"]}',
        '{"n": 12345678901234567890.1234567890123456789}': '{"n": 12345678901234567890.1234567890123456789}',
        '{"t": "\\u0416\\/\\u000A\\u001F\\u007f"}': '{"t": "Ж/\\n\\u001f\x7f"}',
        '{"\\ud83d\\udeb2": 1, "\\uff5e": 2, "\\uff5e": 3}': '{"\uff5e": 3, "\U0001f6b2": 1}',
        '{"half": "\\ud83d"}': '{"half": "\\ud83d"}',
        '{"n": [1e1000001, -0.0, 0e99999999999]}': '{"n": [1'
        + "0" * 1_000_001
        + ".0, 0.0, 0.0]}",
        "{'a':" * 995 + "1.10" + "}" * 995: '{"a": ' * 995 + "1.1" + "}" * 995,
    }
    log_df = frame(spark, RAW_DELIVERIES, log_rows(*expected))
    assert (
        dict(
            log_df.select(
                "object_value", canonicalize_json_object(F.col("object_value"))
            ).collect()
        )
        == expected
    )


def test_canonical_json_is_null_exactly_when_payload_is_unparseable(spark):
    extra_fields = [
        f'"{"k" * 60_000}": 1',
        '"a": ' + "[" * 2000 + "]" * 2000,
        '"a": ' + "[" * 990 + "]" * 990,
    ]
    log_df = frame(
        spark,
        RAW_DELIVERIES,
        log_rows(*(f"{VALID_PAYLOAD[:-1]}, {field}}}" for field in extra_fields)),
    )
    parsed_df = payloads.parse_log(log_df, payloads.DELIVERY_RECORD).withColumn(
        "text", canonicalize_json_object(F.col("object_value"))
    )
    assert all(row.is_valid == (row.text is not None) for row in parsed_df.collect())


def test_error_identifies_number_too_large_for_plain_notation(spark):
    with pytest.raises(PythonException, match="1e9999999999 has no plain form"):
        spark.range(1).select(
            canonicalize_json_object(F.lit('{"n": 1e9999999999}'))
        ).collect()


def test_serializes_typed_values_to_canonical_json(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-06-01 12:00:00.9' AS at, map('я', 1.50, '_b', NULL) AS amounts"
    )
    actual = df.select(to_canonical_json(F.struct("*"))).first()[0]
    assert actual == '{"amounts": {"_b": null, "я": 1.5}, "at": "2024-06-01 12:00:00"}'
