"""Test that every query expressible in SQL returns the same result as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_df_equal, run_sql, write_tables
from waybill.catalog import QUERIES
from waybill.crosscheck import has_reference_sql, load_reference_sql

EXACT_QUERIES = [name for name in QUERIES if has_reference_sql(name)]
LOAD_QUERIES = [
    "load_deliveries",
    "run_detail_store",
    "resume_blocked_load",
    "catch_up_daily_loads",
    "stream_loads",
]

CASES = [
    *(("sample", name) for name in EXACT_QUERIES),
    *(("awkward", name) for name in EXACT_QUERIES),
    *(
        (dataset, name)
        for dataset in ("broken_courier", "broken_delivery")
        for name in LOAD_QUERIES
    ),
]


def write_tables_with_malformed_row(folder, table_name: str, row_index: int) -> str:
    tables = generate_edge_case_tables(seed=6)
    tables[table_name][row_index]["object_value"] = "not a record"
    return write_tables(folder, **tables)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_folder, awkward_folder, tmp_path_factory):
    """Run the selected cases in a small thread pool, since query planning dominates the runtime on small tables."""
    # The edge-case tables also run with broadcast joins disabled, in a time zone where some timestamps fall in a DST gap.
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    inputs = {
        "sample": (spark, small_folder),
        "awkward": (edge_case_session, awkward_folder),
        "broken_courier": (
            spark,
            write_tables_with_malformed_row(
                tmp_path_factory.mktemp("courier"), "raw_couriers", 200
            ),
        ),
        "broken_delivery": (
            spark,
            write_tables_with_malformed_row(
                tmp_path_factory.mktemp("delivery"), "raw_deliveries", 330
            ),
        ),
    }

    def assert_matches_reference(dataset: str, query_name: str) -> None:
        session, folder = inputs[dataset]
        assert_df_equal(
            QUERIES[query_name](session, folder),
            run_sql(load_reference_sql(query_name), folder),
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        case: pool.submit(assert_matches_reference, *case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
