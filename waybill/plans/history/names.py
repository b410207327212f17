"""Courier name history (SCD Type 2). The dimension keeps only the earliest name; the raw log has all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import END_OF_TIME, instant
from waybill.operators.merge import last_per_key
from waybill.operators.running import (
    max_before,
    max_overall,
    with_version_numbers,
    with_running_aggregates,
)
from waybill.operators.skew import with_slices
from waybill.session import materialize
from waybill.tables import Table

NAME_HISTORY = Table(
    "courier_name_history",
    {
        "courier_id": "string",
        "version_no": "int",
        "courier_name": "string",
        "active_from": "timestamp_ntz",
        "active_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

_COURIER_KEY = ["courier_id"]


def build_name_versions(couriers: DataFrame, courier_log: DataFrame) -> DataFrame:
    """Build a version for each courier's initial name and each change, ordering the dimension first, then log ids."""

    def select_names(df: DataFrame, source_no: int, timestamp_column: str) -> DataFrame:
        source = F.lit(source_no).alias("source_no")
        return df.select(
            "courier_id",
            source,
            "id",
            "courier_name",
            F.col(timestamp_column).alias("active_from"),
        )

    all_names = materialize(
        select_names(couriers, 0, "active_from").unionByName(
            select_names(courier_log, 1, "update_ts")
        )
    )
    versions = with_version_numbers(
        all_names, _COURIER_KEY, ["source_no", "id"], ["courier_name"]
    )
    return materialize(
        versions.select("courier_id", "version_no", "courier_name", "active_from")
    )


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Set each version's ``active_to`` to the start of the next version, and flag the latest as ``is_current``."""
    next_versions = versions.select(
        "courier_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("active_from").alias("replaced_at"),
    )
    validity = {
        "active_to": F.coalesce("replaced_at", instant(END_OF_TIME)),
        "is_current": F.isnull("replaced_at"),
    }
    return (
        versions.join(next_versions, ["courier_id", "version_no"], "left")
        .withColumns(validity)
        .drop("replaced_at")
    )


def join_names_as_of_order(
    delivery_versions: DataFrame, name_versions: DataFrame
) -> DataFrame:
    """As-of join each delivery to the latest name version begun by its order time, and add the current name.

    Joining on the courier would pair every delivery with every version. Instead, both are unioned into one timeline
    per courier and the latest version is forward-filled.
    """
    projected = delivery_versions.select(
        "delivery_id", "id", "courier_id", F.col("order_ts").alias("moment")
    )
    deliveries = materialize(last_per_key(projected, ["delivery_id"], "id")).withColumn(
        "kind", F.lit(1)
    )
    names = name_versions.select(
        "courier_id",
        F.col("active_from").alias("moment"),
        F.lit(0).alias("kind"),
        F.col("version_no").alias("id"),
        F.struct("version_no", "courier_name").alias("version"),
    )
    order_by = ["moment", "kind", "id"]
    timeline = with_slices(
        deliveries.unionByName(names, allowMissingColumns=True), _COURIER_KEY, order_by
    )
    version = F.col("version")
    return (
        with_running_aggregates(
            timeline,
            _COURIER_KEY,
            order_by,
            at_order=max_before(version),
            newest=max_overall(version),
        )
        .filter(F.col("kind") == 1)
        .select(
            "delivery_id",
            "courier_id",
            F.col("moment").alias("order_ts"),
            "at_order.*",
            F.col("newest.courier_name").alias("current_name"),
        )
    )
