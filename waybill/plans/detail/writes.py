"""Write valid log rows to the detail store, keeping the earliest row per courier and the latest per delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import END_OF_TIME, instant, settlement_period
from waybill.operators.merge import first_per_key, last_per_key, semi_join
from waybill.operators.running import with_row_numbers
from waybill.session import (
    materialize,
    materialize_with_metrics,
    inherit_size_bound,
    measure_size,
)
from waybill.sources.warehouse import Transaction
from waybill.tables import (
    CORRECTABLE_COLUMNS,
    COURIER_MONTH_KEY,
    COURIERS,
    DELIVERIES,
    DELIVERY_COLUMNS,
    LEDGER,
    Table,
)

# The courier-months whose facts changed since the last mart refresh. Populated only once a mart has created the table.
STALE_COURIER_MONTHS = Table(
    "stale_courier_months",
    {column: LEDGER.types[column] for column in COURIER_MONTH_KEY},
)


@dataclass(frozen=True)
class FactChanges:
    """The result of an upsert. ``rows`` holds each delivery's latest ``log_id`` and its ``change_kind``."""

    rows: DataFrame
    inserted: int
    updated: int


def insert_new_couriers(tx: Transaction, versions: DataFrame) -> int:
    """Insert the earliest log row of each courier missing from the dimension, and return the inserted row count.

    Existing rows are never updated, so the dimension is append-only.
    """
    earliest = first_per_key(
        versions.select("courier_id", "id", "courier_name", "update_ts"),
        ["courier_id"],
        "id",
    )
    inserts = materialize(
        earliest.join(tx.read(COURIERS), "courier_id", "left_anti").withColumnRenamed(
            "id", "log_id"
        )
    )
    insert_count = measure_size(inserts).rows
    if insert_count:
        with_ids = with_row_numbers(
            inserts, ["log_id"], "id", after=tx.reserve_ids(COURIERS, insert_count)
        )
        validity_columns = {
            "active_from": F.col("update_ts"),
            "active_to": instant(END_OF_TIME),
        }
        tx.append(COURIERS, with_ids.withColumns(validity_columns))
    return insert_count


def upsert_facts(tx: Transaction, versions: DataFrame) -> FactChanges:
    """Upsert the version with the highest log ``id`` of each delivery. Existing deliveries keep their surrogate key.

    Most of a batch is refetched and unchanged, so only new and changed deliveries are written, once each.
    """
    latest = last_per_key(
        versions.select(F.col("id").alias("log_id"), *DELIVERY_COLUMNS),
        ["delivery_id"],
        "log_id",
    )
    latest = materialize(latest)
    is_inserted = F.col("change_kind") == "inserted"
    is_updated = F.col("change_kind") == "updated"
    classified, (insert_count, update_count) = materialize_with_metrics(
        _classify_changes(latest, _read_affected_partitions(tx, latest)),
        F.count_if(is_inserted),
        F.count_if(is_updated),
    )

    inserts = inherit_size_bound(
        classified,
        classified.filter(is_inserted).select("log_id", *DELIVERY_COLUMNS),
        rows=insert_count,
    )
    updates = inherit_size_bound(
        classified,
        classified.filter(is_updated).select("stored.id", *DELIVERY_COLUMNS),
        rows=update_count,
    )
    if insert_count:
        tx.append(
            DELIVERIES,
            with_row_numbers(
                inserts,
                ["log_id"],
                "id",
                after=tx.reserve_ids(DELIVERIES, insert_count),
            ),
        )
    if update_count:
        tx.correct(DELIVERIES, updates)
    if (insert_count or update_count) and tx.has(STALE_COURIER_MONTHS):
        previous_versions = classified.filter(is_updated).select(
            "delivery_id", "stored.*"
        )
        affected_rows = inserts.unionByName(
            updates.unionByName(previous_versions), allowMissingColumns=True
        )
        tx.append(
            STALE_COURIER_MONTHS,
            affected_rows.select(
                "courier_id", *settlement_period("order_ts")
            ).distinct(),
        )
    return FactChanges(
        classified.select("delivery_id", "log_id", "change_kind"),
        insert_count,
        update_count,
    )


def _read_affected_partitions(tx: Transaction, batch: DataFrame) -> DataFrame:
    """Read the monthly fact partitions that contain any of the batch's deliveries, matched by key only."""
    if len({folder.month for folder in tx.folders(DELIVERIES)}) <= 1:
        return tx.read(DELIVERIES)
    order_dates = semi_join(
        tx.read(DELIVERIES).select("delivery_id", "order_ts"), batch, ["delivery_id"]
    )
    return tx.read(DELIVERIES, months_of=order_dates)


def _classify_changes(latest: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each delivery's existing fact, if any, as ``stored``, and derive ``change_kind`` by comparing the two."""
    stored = semi_join(facts, latest, ["delivery_id"]).select(
        "delivery_id", F.struct("id", *CORRECTABLE_COLUMNS).alias("stored")
    )
    is_unchanged = F.struct(*CORRECTABLE_COLUMNS) == F.col("stored").dropFields("id")
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return latest.join(stored, "delivery_id", "left").withColumn(
        "change_kind", change_kind
    )


def find_new_deliveries(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the deliveries missing from the fact table, each with the lowest ``log_id`` among its versions."""
    first_ids = materialize(
        versions.groupBy("delivery_id").agg(F.min("id").alias("log_id"))
    )
    return first_ids.join(
        semi_join(facts.select("delivery_id"), first_ids, ["delivery_id"]),
        "delivery_id",
        "left_anti",
    )


def assign_surrogate_ids(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every delivery's surrogate key, keeping existing keys and assigning new ones in arrival order."""
    max_id = facts.agg(F.max("id")).first()[0] or 0
    new_keys = with_row_numbers(
        materialize(find_new_deliveries(versions, facts)),
        ["log_id"],
        "id",
        after=max_id,
    )
    existing_keys = facts.select("delivery_id", "id", F.lit(False).alias("is_new"))
    return existing_keys.unionByName(
        new_keys.select("delivery_id", "id", F.lit(True).alias("is_new"))
    )
