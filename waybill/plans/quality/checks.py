"""Data quality checks on the raw logs and flat staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import is_strict_json_object, replace_single_quotes
from waybill.operators.constraints import violates_any_rule, violated_rule_names
from waybill.operators.layout import repartition_small_scan, with_columns_evaluated_once
from waybill.operators.records import RecordSchema
from waybill.sources.payloads import DELIVERY_RECORD, parse_log, parse_valid_couriers
from waybill.tables import FLAT_DELIVERIES


def find_payload_errors(log: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return one row per log id and invalid field, or a single row for a payload that cannot be parsed."""
    return (
        parse_log(log, schema).filter("NOT is_valid").select("id", F.inline("problems"))
    )


def find_delivery_violations(flat_deliveries: DataFrame) -> DataFrame:
    """Return the flat deliveries that violate fact table constraints, with the failed rules in ``violations``."""
    rate = F.col("rate")
    rules = {
        f"{column}_null": F.col(column).isNull()
        for column in FLAT_DELIVERIES.columns
        if column != "address"
    }
    rules["rate_not_positive"] = F.isnan(rate) | (F.rint(rate) <= 0)
    return flat_deliveries.filter(violates_any_rule(rules)).withColumn(
        "violations", violated_rule_names(rules)
    )


def check_quote_swap(log: DataFrame) -> DataFrame:
    """Replace single quotes with double quotes in each payload and report whether it is valid JSON before and after.

    The loads do not need this repair, since they parse both quote styles. It shows what a consumer that relies on
    it would get: an apostrophe in a value corrupts the payload.
    """
    original = F.col("object_value")
    repaired = F.col("repaired_value")
    checked = with_columns_evaluated_once(
        repartition_small_scan(log, "id"),
        {
            "repaired_value": replace_single_quotes(original),
            "json_before": is_strict_json_object(original),
        },
    )
    json_after = F.when(repaired == original, F.col("json_before")).otherwise(
        is_strict_json_object(repaired)
    )
    return checked.select("id", repaired, "json_before", json_after.alias("json_after"))


def find_unknown_couriers(
    delivery_log: DataFrame, courier_log: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Return couriers referenced by parseable deliveries but missing from the dimension; ``is_staged`` if loadable."""
    courier_refs = parse_log(
        delivery_log, DELIVERY_RECORD.only("courier_id", "delivery_id")
    ).filter(F.col("courier_id").isNotNull())
    staged_couriers = (
        parse_valid_couriers(courier_log)
        .select("courier_id", F.lit(True).alias("is_staged"))
        .distinct()
    )
    return (
        courier_refs.groupBy("courier_id")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("id").alias("first_log_id"),
            F.min("update_ts").alias("first_seen_ts"),
        )
        .join(couriers, "courier_id", "left_anti")
        .join(staged_couriers, "courier_id", "left")
        .fillna({"is_staged": False})
    )
