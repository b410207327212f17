"""Round-trip tests for payout file and JDBC exports."""

from datetime import datetime

import pytest

from tests.support import assert_df_equal, make_couriers, make_fact, frame
from waybill.plans.marts.ledger import monthly_ledger
from waybill.plans.marts.payout_files import export_payouts, read_payouts
from waybill.sources.jdbc import Database
from waybill.tables import COURIERS, DELIVERIES

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "\t",
    '"',
    '""',
    '"a"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "\\",
    '\\"',
    "\\N",
]
EDGE_CASE_STRINGS += [
    "null",
    "#a",
    "007",
    "1e5",
    "e\u0301",
    "\u00e9",
    "\ufeffa",
    "\x00",
    "🚲",
    "\u2028",
    "ж" * 5000,
]


def test_payout_export_round_trips_strings_and_replaces_previous_export(
    spark, tmp_path
):
    couriers = [
        row | {"courier_name": row["courier_id"]}
        for row in make_couriers(*EDGE_CASE_STRINGS)
    ]
    facts = [
        make_fact(i, courier_id, tip_sum="0.00002")
        for i, courier_id in enumerate([*EDGE_CASE_STRINGS, "nameless"])
    ]
    facts.append(make_fact(99, order_ts=datetime(2023, 12, 5)))
    ledger_df = monthly_ledger(
        frame(spark, DELIVERIES, facts), frame(spark, COURIERS, couriers)
    )
    path = tmp_path / "payouts"

    for source_df, partition_count in (
        (ledger_df, 2),
        (ledger_df.filter("settlement_year = 2023"), 1),
        (ledger_df.limit(0), 0),
    ):
        export_payouts(source_df, path)
        assert (
            len(list(path.rglob("settlement_year=*/settlement_month=*")))
            == partition_count
        )
        exported_df = read_payouts(spark, path)
        assert_df_equal(exported_df, source_df.select(exported_df.columns).toArrow())
    assert len(list(tmp_path.glob("payouts.superseded/*"))) == 2
    with pytest.raises(FileExistsError, match="no earlier export"):
        export_payouts(ledger_df, tmp_path)


def test_jdbc_export_round_trips_and_overwrites_existing_table(spark):
    # The embedded database runs inside this process; no server is started.
    database = Database.of_session(spark)
    order_ts = datetime(2024, 3, 31, 2, 30, 0, 123456)
    min_decimal = "-99999999999999.99999"
    rows = [
        make_fact(2**40 * i - 5, text, order_ts, order_sum=min_decimal)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    for facts_df in (
        frame(spark, DELIVERIES, rows),
        frame(spark, DELIVERIES, rows[:1]),
        frame(spark, DELIVERIES, []),
    ):
        database.replace_table("facts", facts_df)
        assert_df_equal(
            database.read_table(spark, "facts", split_by="id"), facts_df.toArrow()
        )
