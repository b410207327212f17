"""Export the ledger for payment processing as CSV files partitioned by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.csv_files import read_csv, write_csv
from waybill.sources.files import FileSystemClient
from waybill.tables import COURIER_MONTH_KEY, LEDGER_TYPES, SETTLEMENT_PERIOD, Table

_EXPORT_TABLE = Table(
    "payout_files",
    {
        column: LEDGER_TYPES[column]
        for column in (
            *COURIER_MONTH_KEY,
            "courier_name",
            "orders_count",
            "courier_reward_sum",
        )
    },
)

# This file marks a folder as a complete export.
_MARKER_FILE = "_PAYOUT_EXPORT"


def export_payouts(ledger: DataFrame, path: str) -> None:
    """Publish the ledger at ``path``, replacing any previous export.

    Files are written to a sibling staging directory and renamed into place when complete. The previous export is
    archived for audit under ``<path>.superseded``; the path is briefly absent during the swap. Raises
    ``FileExistsError`` if the path exists and is not an export.
    """
    path = str(path).rstrip("/")
    export_id = uuid.uuid4().hex
    fs = FileSystemClient(ledger.sparkSession, path)
    if fs.exists(path) and not fs.exists(f"{path}/{_MARKER_FILE}"):
        raise FileExistsError(f"{path} exists and is no earlier export")
    staging_path = f"{path}.draft-{export_id}"
    write_csv(ledger.select(_EXPORT_TABLE.columns), staging_path, SETTLEMENT_PERIOD)
    fs.publish_text(f"{staging_path}/{_MARKER_FILE}", export_id)
    if fs.exists(path):
        fs.rename(path, f"{path}.superseded/{fs.read_text(f'{path}/{_MARKER_FILE}')}")
    fs.rename(staging_path, path)


def read_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Read the payout export at ``path``."""
    return read_csv(spark, str(path), _EXPORT_TABLE.schema).select(
        _EXPORT_TABLE.columns
    )
