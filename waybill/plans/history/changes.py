"""Change detection on the delivery log, which consists mostly of refetched duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.money import to_money_total
from waybill.functions.search import search_sorted
from waybill.functions.times import instant, micros_between, settlement_period
from waybill.operators.graph import connected_components, count_partners
from waybill.operators.joins import join_batch, join_lookup
from waybill.operators.merge import last_per_key, lookup_by_keys
from waybill.operators.running import with_version_numbers
from waybill.plans.staging.landing import DELIVERY_FEED
from waybill.session import materialize
from waybill.sources.payloads import DELIVERY_RECORD, parse_log
from waybill.sources.warehouse import Warehouse
from waybill.tables import CORRECTABLE_COLUMNS, SETTLEMENT_PERIOD

COMPACTED_LOG = DELIVERY_FEED.log.with_columns(
    is_valid="boolean", rows_replaced="bigint"
)

_MICROS_PER_DAY = 86_400_000_000


def filter_changed_versions(versions: DataFrame) -> DataFrame:
    """Keep each delivery's first version and any that differs from its predecessor, adding the ``previous`` values."""
    return with_version_numbers(
        materialize(versions), ["delivery_id"], ["id"], CORRECTABLE_COLUMNS
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Build an audit trail of changed fields and amount deltas from the output of ``filter_changed_versions``."""
    previous = F.col("previous")
    changed_fields = F.concat_ws(
        ",",
        *(F.when(F.col(name) != previous[name], name) for name in CORRECTABLE_COLUMNS),
    )
    return changes.select(
        "id",
        "delivery_id",
        "version_no",
        "update_ts",
        F.when(previous.isNotNull(), changed_fields).alias("changed_fields"),
        to_money_total(F.col("order_sum") - previous.order_sum).alias(
            "order_sum_change"
        ),
        to_money_total(F.col("tip_sum") - previous.tip_sum).alias("tip_sum_change"),
    )


def compute_arrival_lags(changes: DataFrame, lookback: timedelta) -> DataFrame:
    """Count first versions and corrections by days from order to arrival, with the cumulative share at each lag."""
    lag_micros = F.greatest(
        micros_between(F.col("order_ts"), F.col("update_ts")), F.lit(0)
    )
    lag_days = F.call_function(
        "div", lag_micros + (_MICROS_PER_DAY - 1), F.lit(_MICROS_PER_DAY)
    ).cast("int")
    version_kind = F.when(F.col("version_no") == 1, "first").otherwise("correction")
    # The window partitions are small: one row per day of lag.
    kind_window = Window.partitionBy("version_kind")
    covered_share = F.sum("versions").over(kind_window.orderBy("lag_days")) / F.sum(
        "versions"
    ).over(kind_window)
    return (
        changes.groupBy(version_kind.alias("version_kind"), lag_days.alias("lag_days"))
        .agg(F.count("*").alias("versions"))
        .withColumns(
            {
                "covered_share": covered_share,
                "within_lookback": F.col("lag_days") <= lookback.days,
            }
        )
    )


def compact_log(warehouse: Warehouse) -> None:
    """Deduplicate the raw delivery log to each delivery's latest valid row, keeping all invalid rows for repair."""
    is_valid = F.col("is_valid")
    with warehouse.transaction() as tx:
        # Give each invalid row a unique key so that it survives deduplication.
        keyed_log = parse_log(tx.read(DELIVERY_FEED.log), DELIVERY_RECORD).select(
            F.when(is_valid, F.col("delivery_id")).alias("delivery_id"),
            F.when(~is_valid, F.col("id")).alias("invalid_id"),
            *DELIVERY_FEED.log.columns,
            is_valid,
        )
        rows_replaced = (F.count("*") - 1).alias("rows_replaced")
        compacted = last_per_key(
            keyed_log, ["delivery_id", "invalid_id"], "id", rows_replaced
        )
        # Sort by id so that each file holds an id range and scans above a cursor can skip most files.
        tx.replace(COMPACTED_LOG, compacted.orderBy("id"))


def compute_totals_as_of(
    facts: DataFrame, versions: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute monthly totals as of each snapshot time, overlaying the stored facts with the versions landed before it.

    To avoid duplicating the facts per snapshot, each row is tagged with the range of snapshots in which it is
    current, and only the aggregates are exploded over that range.
    """
    snapshot_times = sorted(set(snapshot_times))
    fact_columns = ["delivery_id", "courier_id", "order_ts", "order_sum", "tip_sum"]
    first_snapshot_index = search_sorted(
        F.col("update_ts"), snapshot_times, "timestamp_ntz"
    )
    # The window input has at most one version per delivery and snapshot.
    newer_window = (
        Window.partitionBy("delivery_id")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    log_versions = materialize(
        last_per_key(
            versions.select(*fact_columns, "id", first_snapshot_index.alias("since")),
            ["delivery_id", "since"],
            "id",
        )
        .withColumn("until", F.min("since").over(newer_window))
        .drop("id")
    )
    superseded_at = materialize(
        log_versions.groupBy("delivery_id").agg(F.min("since").alias("until"))
    )
    stored_facts = join_batch(
        facts.select(*fact_columns, F.lit(0).alias("since")),
        superseded_at,
        ["delivery_id"],
        "left",
    )

    amount_sums = [F.sum(name).alias(name) for name in ("order_sum", "tip_sum")]
    since, until = F.col("since"), F.col("until")
    return (
        stored_facts.unionByName(log_versions)
        .fillna({"until": len(snapshot_times)})
        .filter(since < until)
        .groupBy("courier_id", *settlement_period("order_ts"), since, until)
        .agg(F.count("*").alias("deliveries"), *amount_sums)
        .withColumn(
            "snapshot_ts",
            F.explode(
                F.slice(
                    F.array(*map(instant, snapshot_times)), since + 1, until - since
                )
            ),
        )
        .groupBy("snapshot_ts", *SETTLEMENT_PERIOD)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct("courier_id").alias("couriers"),
            to_money_total(F.sum("order_sum")).alias("orders_total_sum"),
            to_money_total(F.sum("tip_sum")).alias("tips_sum"),
        )
    )


def find_handover_groups(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Group couriers into connected components, linking those who have been assigned the same delivery."""
    columns = ["delivery_id", "courier_id"]
    log_assignments = materialize(versions.select(columns).distinct())
    stored_assignments = lookup_by_keys(
        facts.select(columns), log_assignments, ["delivery_id"]
    )
    assignments = materialize(
        log_assignments.unionByName(stored_assignments).distinct()
    )
    reassigned_deliveries = (
        assignments.groupBy("delivery_id")
        .agg(F.min("courier_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = materialize(
        join_lookup(
            assignments, materialize(reassigned_deliveries), ["delivery_id"], "inner"
        )
    )

    # Linking each of a delivery's couriers to ``first_holder`` gives the same components as linking all pairs.
    components = materialize(
        connected_components(edges, "courier_id", "first_holder").toDF(
            "courier_id", "group_id"
        )
    )
    group_sizes = materialize(
        components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return (
        join_lookup(components, group_sizes, ["group_id"], "inner")
        .join(count_partners(edges, "delivery_id", "courier_id"), "courier_id")
        .select("courier_id", "group_id", "group_size", "partners")
    )
