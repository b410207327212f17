"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from waybill.sources.feed_client import HttpService, FeedSelection
from waybill.sources.warehouse import Warehouse
from waybill.tables import INPUT_TABLES, Table

NOON = datetime(2024, 6, 1, 12)
FAR_FUTURE = datetime(2099, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,5)": pa.decimal128(19, 5),
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in table.types.items()}
    )


def frame(spark, table: Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, part: int = 0, **rows: list[dict]) -> str:
    """Write one Parquet part file per given input table. Part 0 also creates the omitted tables as empty."""
    for table in INPUT_TABLES:
        directory = folder / f"{table.name}.parquet"
        directory.mkdir(parents=True, exist_ok=True)
        if part == 0 or table.name in rows:
            # Write then rename so a running stream never reads a partial file; Spark ignores names starting with "_".
            pq.write_table(
                make_arrow_table(table, rows.get(table.name, [])), directory / "_draft"
            )
            (directory / "_draft").rename(directory / f"part-{part}.parquet")
    return str(folder)


def make_warehouse(spark, folder: Path, **rows: list[dict]) -> Warehouse:
    return Warehouse.over(
        spark,
        write_tables(folder / "input", **rows),
        INPUT_TABLES,
        str(folder / "warehouse"),
    )


def make_fact(
    row_id: int, courier_id: str = "c1", order_ts: datetime = NOON, **overrides
) -> dict:
    defaults = {
        "delivery_ts": order_ts + timedelta(minutes=30),
        "rate": 5,
        "order_sum": 1000,
        "tip_sum": 0,
    }
    keys = {
        "id": row_id,
        "delivery_id": f"d{row_id}",
        "courier_id": courier_id,
        "order_id": f"o{row_id}",
    }
    return {**keys, "order_ts": order_ts, **defaults, **overrides}


def make_couriers(*courier_ids: str) -> list[dict]:
    return [
        {
            "id": row_id,
            "courier_id": courier_id,
            "courier_name": courier_id.upper(),
            "active_from": NOON,
            "active_to": FAR_FUTURE,
        }
        for row_id, courier_id in enumerate(courier_ids, start=1)
    ]


def make_delivery_record(
    delivery_id: str = "d1", courier_id: str = "c1", **overrides
) -> dict:
    return {
        "order_id": "o1",
        "order_ts": "2024-06-01 12:00:00",
        "delivery_id": delivery_id,
        "courier_id": courier_id,
        "address": "1 Mill Lane",
        "delivery_ts": "2024-06-01 12:30:00",
        "rate": 5,
        "sum": 1000,
        "tip_sum": 0,
        **overrides,
    }


def log_rows(*records: dict | str, first_id: int = 1) -> list[dict]:
    """Build raw log rows with consecutive ids and ``update_ts`` values one minute apart."""
    return [
        {
            "id": row_id,
            "object_value": record if isinstance(record, str) else json.dumps(record),
            "update_ts": NOON + timedelta(minutes=row_id),
        }
        for row_id, record in enumerate(records, start=first_id)
    ]


def make_response(
    page_id: int, offset: int, body: list | str | None, **overrides
) -> dict:
    defaults = {
        "fetch_id": 1,
        "feed_name": "deliveries",
        "run_ts": NOON,
        "http_status": 200,
    }
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "page_offset": offset,
        "body": body_text,
        **defaults,
        **overrides,
    }


def write_feed_pages(
    folder: Path,
    selection: FeedSelection,
    records: list[dict],
    concurrency: int = 8,
    sort_field: str = "id",
) -> str:
    """Mock a paginated feed with one file per page, named after its request URL, and return the base URL."""
    service = HttpService(folder.as_uri(), sort_field=sort_field)
    requests = [
        (offset, 50) for offset in range(0, len(records) + 50 * (concurrency + 1), 50)
    ]
    for offset, limit in [*requests, (len(records), 50 - len(records) % 50)]:
        file_name = unquote(service.url(selection, offset, limit).rpartition("/")[2])
        (folder / file_name).write_text(json.dumps(records[offset : offset + limit]))
    return service.base_url


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _to_multiset(table: pa.Table) -> Counter:
    def normalize(value):
        return (
            ("nan" if math.isnan(value) else round(value, 9))
            if isinstance(value, float)
            else value
        )

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def assert_df_equal(rows, expected: pa.Table) -> None:
    """Assert that the DataFrame has the expected columns, types and rows, counting duplicates and ignoring row order."""
    actual = rows.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    extra = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {sorted(extra, key=str)[:3]}, missing {sorted(missing, key=str)[:3]}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
