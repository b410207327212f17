"""Small synthetic tables full of edge cases: skewed keys, ties, period boundaries, orphan rows and malformed data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import FAR_FUTURE, make_response

EDGE_CASE_NAMES = [
    "Анна",
    "O'Neil",
    "",
    " padded ",
    'say "hi"',
    "two\r\nlines",
    "a,b",
    "e\u0301",
    "\u00e9",
    "🚲",
    "\\N",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-20.5",
    "0.00001",
    "1999.99999",
    "2000",
    "2142.85714",
    "2142.85715",
    "2187.5",
    "3333.33333",
    "8000",
]

# Boundaries of months and of the default periods, plus a time in the DST gap of some time zones.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 1, 2, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 6, 3),
    datetime(2024, 6, 16, 23, 59, 59, 500000),
    datetime(2024, 6, 24),
]
TIME_DELTAS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 30, 60, 90, 150, 1440, 4000)
] + [timedelta(microseconds=1)]

EXISTING_COURIER_IDS = [
    "fleet",
    "",
    "c1",
    "C1",
    "c2",
    "c3",
    "c4",
    "\uff5e",
    "\U0001f6b2",
    "exactly-4.9",
]
NEW_COURIER_IDS = ["new1", "new2", "new3"]

# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    "",
    "[]",
    "<html>busy</html>",
    "{'_id': 'x', 'name': None}",
    '{"delivery_id": "cut',
    "{'a': '\\xa0'}",
    "{}",
]

CURSOR = 100


def _skewed_choice(rng: Random, keys: list):
    """Pick a random key, returning the first one with a probability of at least 1/3 to simulate skew."""
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _generate_delivery(rng: Random, delivery_id: str, courier_ids: list[str]) -> dict:
    order_ts = _skewed_choice(rng, EDGE_CASE_TIMESTAMPS) + rng.choice(TIME_DELTAS)
    return {
        "order_id": _skewed_choice(rng, [f"o{i}" for i in range(300)]),
        "order_ts": order_ts,
        "delivery_id": delivery_id,
        "courier_id": _skewed_choice(rng, courier_ids),
        "delivery_ts": order_ts
        + rng.choice([*TIME_DELTAS, timedelta(minutes=-5), timedelta(seconds=1799.5)]),
        "rate": rng.choice([1, 3, 4, 4, 5, 5, 5, 5]),
        "order_sum": rng.choice(EDGE_CASE_AMOUNTS),
        "tip_sum": rng.choice(["0", "0", "0.00001", "50.5"]),
    }


def _to_delivery_record(delivery: dict) -> dict:
    record = {
        key: str(value) if isinstance(value, datetime) else value
        for key, value in delivery.items()
    }
    record["sum"] = record.pop("order_sum")
    return record


def _generate_facts(rng: Random) -> list[dict]:
    courier_ids = [*EXISTING_COURIER_IDS[:-1], "new1", "orphan"]
    facts = [_generate_delivery(rng, f"d{i}", courier_ids) for i in range(400)]
    facts += [
        _generate_delivery(rng, f"edge{i}", ["exactly-4.9"])
        | {"order_ts": EDGE_CASE_TIMESTAMPS[3], "rate": 5 if i else 4}
        for i in range(10)
    ]
    tied_delivery = _generate_delivery(rng, "twin1", ["orphan-twin1"]) | {"rate": 50}
    facts += [
        tied_delivery,
        tied_delivery | {"delivery_id": "twin2", "courier_id": "orphan-twin2"},
    ]
    return [row | {"id": 3 * i} for i, row in enumerate(facts)]


def _generate_log_rows(rng: Random, records: list[dict | str]) -> list[dict]:
    """Wrap records in log rows whose ingestion timestamps span six weeks and are sometimes out of order."""
    hours_per_record = 42 * 24 / len(records)
    return [
        {
            "id": 5 * i + 1,
            "object_value": (
                record
                if isinstance(record, str)
                else rng.choice([json.dumps, repr])(record)
            ),
            "update_ts": datetime(2024, 5, 19)
            + timedelta(hours=6 * (int(i * hours_per_record / 6) + rng.randint(-2, 2))),
        }
        for i, record in enumerate(records)
    ]


def _generate_courier_log(rng: Random) -> list[dict]:
    def generate_records(courier_ids: list[str], count: int) -> list[dict]:
        return [
            {
                "_id": _skewed_choice(rng, courier_ids),
                "name": _skewed_choice(rng, EDGE_CASE_NAMES),
            }
            for _ in range(count)
        ]

    invalid_records = [
        *MALFORMED_PAYLOADS,
        {"_id": 7, "name": "number"},
        {"_id": "nameless"},
        '{"_id": "x", "name": null}',
    ]
    return _generate_log_rows(
        rng,
        [
            *invalid_records,
            *generate_records(EXISTING_COURIER_IDS, 150),
            *generate_records(["fleet", *NEW_COURIER_IDS], 100),
        ],
    )


def _generate_delivery_log(rng: Random, facts: list[dict]) -> list[dict]:
    latest_by_id = {
        row["delivery_id"]: {key: value for key, value in row.items() if key != "id"}
        for row in facts
    }
    delivery_ids = [f"d{i}" for i in range(340, 460)]

    def generate_versions(courier_ids: list[str], count: int) -> list[dict]:
        records = []
        for delivery_id in (_skewed_choice(rng, delivery_ids) for _ in range(count)):
            new_version = _generate_delivery(rng, delivery_id, courier_ids)
            if (
                delivery_id not in latest_by_id
                or latest_by_id[delivery_id]["courier_id"] not in courier_ids
            ):
                latest_by_id[delivery_id] = new_version
            elif rng.random() < 0.5:
                latest_by_id[delivery_id] |= {
                    field: new_version[field]
                    for field in rng.sample(sorted(new_version), 2)
                }
            records.append(_to_delivery_record(latest_by_id[delivery_id]))
        return records

    def generate_invalid_records() -> list[dict | str]:
        valid_record = _to_delivery_record(
            _generate_delivery(rng, delivery_ids[0], ["c1"])
        )
        invalid_overrides = [
            {"rate": 0.5},
            {"rate": "five"},
            {"sum": 10**15},
            {"order_ts": "2024-02-30 10:00:00"},
        ]
        invalid_overrides += [{"order_id": 5}, {"courier_id": 5}]
        record_without_tip = {
            key: value for key, value in valid_record.items() if key != "tip_sum"
        }
        return [
            *MALFORMED_PAYLOADS,
            *(valid_record | override for override in invalid_overrides),
            json.dumps(valid_record | {"tip_sum": None}),
            record_without_tip,
        ]

    known_courier_records = generate_versions(EXISTING_COURIER_IDS, 200)
    late_courier_records = generate_versions(
        [*EXISTING_COURIER_IDS, *NEW_COURIER_IDS], 250
    )
    return _generate_log_rows(
        rng,
        [
            *generate_invalid_records(),
            *known_courier_records,
            *late_courier_records,
            *generate_versions(["never"], 1),
            *generate_invalid_records(),
            *generate_versions(["c2", "never"], 30),
        ],
    )


def _generate_feed_pages(rng: Random) -> list[dict]:
    pages: list[dict] = []

    def add_fetch(
        feed_name: str,
        day: int,
        records: list[dict],
        has_end_page: bool = True,
        **bounds,
    ) -> None:
        fetch_metadata = {
            "feed_name": feed_name,
            "fetch_id": 1000 - len(pages),
            "run_ts": datetime(2024, 7, day),
            **bounds,
        }

        def add_response(offset: int, body, status: int | None = 200) -> None:
            pages.append(
                make_response(
                    len(pages) + 1, offset, body, http_status=status, **fetch_metadata
                )
            )

        for offset in range(0, len(records), 2):
            if rng.random() < 0.3:
                add_response(
                    offset,
                    *rng.choice(
                        [
                            ("[]", 429),
                            (None, None),
                            ('[{"cut', 200),
                            ("{}", 200),
                            ("[1]", 200),
                        ]
                    ),
                )
            if rng.random() < 0.95:
                add_response(offset, records[offset : offset + 2])
            if rng.random() < 0.1:
                add_response(offset, records[:1])
        if has_end_page:
            add_response(len(records) + 2, records[:1])
            add_response(len(records), [])

    def generate_named_records(count: int) -> list[dict]:
        return [
            {
                "_id": _skewed_choice(rng, EXISTING_COURIER_IDS),
                "name": rng.choice(EDGE_CASE_NAMES),
            }
            for _ in range(count)
        ]

    def generate_deliveries(
        count: int, courier_ids: list[str] = EXISTING_COURIER_IDS
    ) -> list[dict]:
        delivery_ids = [f"d{i}" for i in range(60)]
        extra_fields = {"address": 'a } " [ b', "meta": {"tags": [{"x": 1.0}]}}
        return [
            _to_delivery_record(
                _generate_delivery(rng, _skewed_choice(rng, delivery_ids), courier_ids)
            )
            | extra_fields
            for _ in range(count)
        ]

    add_fetch("couriers", 1, generate_named_records(90))
    add_fetch("deliveries", 1, generate_deliveries(150))
    add_fetch("couriers", 3, generate_named_records(6))
    add_fetch("couriers", 3, generate_named_records(5))
    add_fetch("deliveries", 3, generate_deliveries(9), has_end_page=False)
    add_fetch("couriers", 5, generate_named_records(6), has_end_page=False)
    add_fetch(
        "deliveries",
        5,
        [
            *generate_deliveries(9),
            *generate_deliveries(6, ["never"]),
            {"delivery_id": 5},
            {},
        ],
    )
    add_fetch(
        "deliveries",
        5,
        [*generate_deliveries(30), {"order_ts": "2024-06-05 10:00:00", "rate": "4.5"}],
        to_ts=EDGE_CASE_TIMESTAMPS[5],
    )
    add_fetch(
        "restaurants", 5, [*generate_named_records(5), {"_id": 5}, {"name": None}]
    )
    return pages


def _generate_flat_deliveries(rng: Random, facts: list[dict]) -> list[dict]:
    rows = [_skewed_choice(rng, facts[:80]) for _ in range(150)]
    for i in range(100):
        row = _generate_delivery(
            rng, f"d{350 + i % 70}", [*EXISTING_COURIER_IDS, "orphan"]
        )
        row["rate"] = rng.choice([-1, 0, 0.5, 0.51, 4.5, 5, float("nan"), float("inf")])
        rows.append({key: _maybe_null(rng, value) for key, value in row.items()})
    return rows


def _generate_sales_tables(rng: Random) -> dict[str, list[dict]]:
    active_to_values = [
        FAR_FUTURE,
        FAR_FUTURE,
        FAR_FUTURE,
        datetime(2024, 7, 1),
        datetime(2024, 6, 1),
        None,
    ]
    timestamps = [
        datetime(2024, 4, 20, 12) + timedelta(days=5 * (i // 2)) for i in range(30)
    ]
    orders = [
        {
            "id": i,
            "order_key": _maybe_null(
                rng, _skewed_choice(rng, [f"o{key}" for key in range(350)])
            ),
            "restaurant_id": _maybe_null(
                rng, _skewed_choice(rng, list(range(len(active_to_values) + 1)))
            ),
            "timestamp_id": _maybe_null(
                rng, _skewed_choice(rng, list(range(len(timestamps) + 2)))
            ),
            "order_status": _maybe_null(
                rng, rng.choice(["CLOSED"] * 9 + ["closed", "CLOSED ", "OPEN"])
            ),
        }
        for i in range(300)
    ]
    amount_columns = ("total_sum", "bonus_payment", "bonus_grant")
    line_items = [
        {
            "order_id": _maybe_null(rng, _skewed_choice(rng, list(range(310)))),
            **{
                name: _maybe_null(rng, rng.choice(EDGE_CASE_AMOUNTS))
                for name in amount_columns
            },
        }
        for _ in range(600)
    ]
    return {
        "dm_restaurants": [
            {
                "id": i,
                "restaurant_name": None if i == 1 else EDGE_CASE_NAMES[i],
                "active_to": active_to,
            }
            for i, active_to in enumerate(active_to_values)
        ],
        "dm_timestamps": [
            {"id": i, "ts": ts, "order_date": None if i % 10 == 9 else ts.date()}
            for i, ts in enumerate(timestamps)
        ],
        "dm_orders": orders,
        "fct_product_sales": line_items,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    facts = _generate_facts(rng)
    workflow_keys = [
        "courier_from_stg_to_dds_workflow",
        "deliveries_raw_to_dds_workflow",
    ]
    validity_period = {"active_from": EDGE_CASE_TIMESTAMPS[1], "active_to": FAR_FUTURE}
    return {
        "fct_deliveries": facts,
        "dm_couriers": [
            {
                "id": 2 * i,
                "courier_id": courier_id,
                "courier_name": EDGE_CASE_NAMES[i],
                **validity_period,
            }
            for i, courier_id in enumerate(EXISTING_COURIER_IDS)
        ],
        "wf_settings": [
            {
                "id": i,
                "workflow_key": key,
                "workflow_settings": json.dumps({"last_loaded_id": CURSOR}),
            }
            for i, key in enumerate(workflow_keys)
        ],
        "raw_couriers": _generate_courier_log(rng),
        "raw_deliveries": _generate_delivery_log(rng, facts),
        "feed_pages": _generate_feed_pages(rng),
        "flat_deliveries": _generate_flat_deliveries(rng, facts),
        **_generate_sales_tables(rng),
    }
