"""Streaming jobs that derive latest versions, a change feed and courier wait times from the raw delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import seconds_between
from waybill.operators.joins import join_lookup
from waybill.operators.merge import last_per_key, lookup_by_keys, semi_join
from waybill.operators.running import filter_changed_rows
from waybill.operators.skew import with_slices
from waybill.plans.detail.quarantine import QUARANTINE, quarantine_invalid
from waybill.session import materialize, measure_size
from waybill.sources.payloads import parse_valid_couriers, parse_valid_deliveries
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL, merge_batch, start_stream
from waybill.tables import CORRECTABLE_COLUMNS, COURIERS, DELIVERY_TYPES, Table

LATEST_DELIVERIES = Table(
    "latest_deliveries",
    {**DELIVERY_TYPES, "log_id": "bigint", "log_rows": "bigint"},
    dated_by="order_ts",
)

DELIVERY_CHANGES = Table(
    "delivery_changes", {"id": "bigint", "update_ts": "timestamp_ntz", **DELIVERY_TYPES}
)

COURIER_WAIT_TIMES = Table(
    "courier_waits",
    {
        "id": "bigint",
        "delivery_id": "string",
        "courier_id": "string",
        "update_ts": "timestamp_ntz",
        "courier_seen_ts": "timestamp_ntz",
        "wait_seconds": "bigint",
    },
    dated_by="update_ts",
)

# A row is appended only if its timestamp is earlier than all existing rows for that courier.
_COURIER_FIRST_SEEN = Table(
    "courier_sightings", {"courier_id": "string", "courier_seen_ts": "timestamp_ntz"}
)

_DELIVERY = ["delivery_id"]
_COURIER = ["courier_id"]
_LAST_COMPARED_ID_KEY = f"{DELIVERY_CHANGES.name}.last_log_id"


def get_quarantine_table(latest: Table) -> Table:
    """Return the quarantine table for invalid rows that ``upsert_latest`` excludes from ``latest``."""
    return Table(f"{latest.name}_quarantine", QUARANTINE.types)


def upsert_latest(
    tx: Transaction, batch: DataFrame, latest: Table = LATEST_DELIVERIES
) -> DataFrame:
    """Upsert raw rows into ``latest``, keeping each delivery's version with the highest log id; return affected rows."""

    def deduplicate_versions(versions: DataFrame) -> DataFrame:
        latest_versions = last_per_key(
            versions, _DELIVERY, "log_id", F.sum("log_rows").alias("all_rows")
        )
        return latest_versions.withColumn("log_rows", F.col("all_rows")).drop(
            "all_rows"
        )

    versions = quarantine_invalid(
        tx, batch, get_quarantine_table(latest)
    ).withColumnRenamed("id", "log_id")
    return merge_batch(
        tx,
        latest,
        versions.withColumn("log_rows", F.lit(1)),
        _DELIVERY,
        deduplicate_versions,
    )


def start_latest_deliveries_stream(
    warehouse: Warehouse, delivery_log: DataFrame, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain ``latest_deliveries``. Rows may arrive out of order; an older version never overwrites a newer one."""
    return start_stream(
        delivery_log, warehouse, LATEST_DELIVERIES.name, upsert_latest, every
    )


def start_delivery_changes_stream(
    warehouse: Warehouse, delivery_log: DataFrame, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append new and changed deliveries to ``delivery_changes``. Batches must arrive in id order."""
    return start_stream(
        delivery_log, warehouse, DELIVERY_CHANGES.name, _append_changes, every
    )


def _append_changes(tx: Transaction, batch: DataFrame) -> None:
    versions = materialize(parse_valid_deliveries(batch))
    first_id, last_id = versions.agg(F.min("id"), F.max("id")).first()
    if first_id is None:
        return
    if _LAST_COMPARED_ID_KEY in tx.marks:
        if first_id <= tx.marks[_LAST_COMPARED_ID_KEY]:
            raise ValueError(
                f"Log row {first_id} arrived after row {tx.marks[_LAST_COMPARED_ID_KEY]}"
            )
        # A delivery's latest change has the same values as its latest log row, so the change feed doubles as state.
        delivery_ids = materialize(versions.select(_DELIVERY).distinct())
        previous_changes = join_lookup(
            tx.read(DELIVERY_CHANGES), delivery_ids, _DELIVERY, "left_semi"
        )
        versions = versions.unionByName(
            materialize(last_per_key(previous_changes, _DELIVERY, "id"))
        )
    changes = filter_changed_rows(
        with_slices(versions, _DELIVERY, ["id"]), _DELIVERY, ["id"], CORRECTABLE_COLUMNS
    )
    tx.append(DELIVERY_CHANGES, changes.filter(F.col("id") >= first_id))
    tx.marks[_LAST_COMPARED_ID_KEY] = last_id


def start_courier_wait_times_stream(
    warehouse: Warehouse,
    courier_log: DataFrame,
    delivery_log: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Record in ``courier_waits`` how long each delivery waited for a courier missing from the courier dimension.

    Both logs may arrive out of order. Unmatched deliveries never expire, and a delivery is rematched if an earlier
    record for its courier arrives.
    """
    combined_log = courier_log.withColumn("is_courier", F.lit(True)).union(
        delivery_log.withColumn("is_courier", F.lit(False))
    )
    return start_stream(
        combined_log, warehouse, COURIER_WAIT_TIMES.name, _match_couriers, every
    )


def _aggregate_first_seen(df: DataFrame) -> DataFrame:
    return df.groupBy("courier_id").agg(
        F.min("courier_seen_ts").alias("courier_seen_ts")
    )


def _upsert_first_seen(tx: Transaction, courier_rows: DataFrame) -> DataFrame:
    """Record first-seen timestamps that are new or earlier than the stored ones, and return those couriers' ids."""
    incoming = materialize(
        _aggregate_first_seen(
            parse_valid_couriers(courier_rows).withColumnRenamed(
                "update_ts", "courier_seen_ts"
            )
        )
    )
    existing = _aggregate_first_seen(
        semi_join(tx.read(_COURIER_FIRST_SEEN), incoming, _COURIER)
    ).toDF("courier_id", "known_ts")
    is_new_or_earlier = F.col("known_ts").isNull() | (
        F.col("courier_seen_ts") < F.col("known_ts")
    )
    updates = materialize(
        incoming.join(existing, _COURIER, "left").filter(is_new_or_earlier)
    )
    tx.append(_COURIER_FIRST_SEEN, updates)
    return updates.select(_COURIER)


def _match_couriers(tx: Transaction, batch: DataFrame) -> None:
    columns = ["id", "delivery_id", "courier_id", "update_ts"]
    updated_courier_ids = _upsert_first_seen(tx, batch.filter("is_courier"))
    stale_waits = materialize(
        join_lookup(
            tx.read(COURIER_WAIT_TIMES).select(columns),
            updated_courier_ids,
            _COURIER,
            "left_semi",
        )
    )

    deliveries = materialize(
        parse_valid_deliveries(batch.filter("NOT is_courier")).select(columns)
    )
    new_waits = materialize(
        join_lookup(
            deliveries, tx.read(COURIERS).select(_COURIER), _COURIER, "left_anti"
        )
    )
    waits = new_waits.withColumn("is_new", F.lit(True)).unionByName(
        stale_waits.withColumn("is_new", F.lit(False))
    )

    seen_ts = F.col("courier_seen_ts")
    wait_seconds = F.when(
        seen_ts.isNotNull(),
        F.greatest(seconds_between(F.col("update_ts"), seen_ts), F.lit(0)),
    )
    first_seen = materialize(
        _aggregate_first_seen(
            lookup_by_keys(tx.read(_COURIER_FIRST_SEEN), waits, _COURIER)
        )
    )
    matched = join_lookup(waits, first_seen, _COURIER).withColumn(
        "wait_seconds", wait_seconds
    )
    tx.append(COURIER_WAIT_TIMES, matched.filter("is_new"))
    if measure_size(stale_waits).rows:
        tx.correct(COURIER_WAIT_TIMES, matched.filter("NOT is_new"))
