"""Estimates from sketches against exact counts."""

import pytest

from tests.support import make_delivery_record, log_rows, run_sql, write_tables
from waybill.crosscheck import expand_sql_includes
from waybill.plans.activity import queries


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_couriers_and_orders(spark, folder):
    exact = run_sql(
        """SELECT grain, CASE grain WHEN 'day' THEN order_ts WHEN 'month' THEN date_trunc('month', order_ts) END::DATE,
                  count(*), count(DISTINCT courier_id), count(DISTINCT order_id)
           FROM (SELECT *, unnest(['day', 'month', 'total']) AS grain FROM fct_deliveries) GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_active_couriers(spark, folder).collect()
    }
    assert len(estimates) == exact.num_rows
    for grain, start, deliveries, *distinct in (
        row.values() for row in exact.to_pylist()
    ):
        assert estimates[grain, start][0] == deliveries
        assert estimates[grain, start][1:] == pytest.approx(distinct, rel=0.05)


def test_delivery_time_quantiles(spark, folder):
    exact = run_sql(
        """SELECT date_trunc('month', order_ts)::DATE, hour(order_ts),
                  list((epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000)
           FROM fct_deliveries WHERE delivery_ts > order_ts GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_delivery_time_quantiles(spark, folder).collect()
    }
    assert len(estimates) == exact.num_rows
    for month, hour, durations in (row.values() for row in exact.to_pylist()):
        count, *quantiles = estimates[month, hour]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for share, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in durations
            assert (
                sum(duration < estimate for duration in durations)
                <= (share + 0.005) * count + 1
            )
            assert (
                sum(duration <= estimate for duration in durations)
                >= (share - 0.005) * count - 1
            )


def assert_heavy_hitter_estimates(spark, folder):
    sql = "SELECT courier_id, count(*) FROM ${logged_deliveries} WHERE courier_id IS NOT NULL GROUP BY ALL"
    exact = dict(
        row.values() for row in run_sql(expand_sql_includes(sql), folder).to_pylist()
    )
    rows = sum(exact.values())
    reported = dict(queries.approx_heavy_couriers(spark, folder).collect())
    assert {
        courier for courier, count in exact.items() if count >= 0.002 * rows
    } <= set(reported)
    for courier, estimate in reported.items():
        assert exact[courier] >= 0.001 * rows >= abs(estimate - exact[courier])


def test_heavy_couriers(spark, folder):
    assert_heavy_hitter_estimates(spark, folder)


def test_an_empty_log_has_no_heavy_couriers(spark, tmp_path):
    assert queries.approx_heavy_couriers(spark, write_tables(tmp_path)).collect() == []


def test_heavy_couriers_among_more_than_the_sketch_can_track(spark, tmp_path):
    names = [f"light{number}" for number in range(30_000)] + [
        f"c{size}" for size in range(160) for _ in range(size)
    ]
    log = log_rows(*({"courier_id": name} for name in names), make_delivery_record())
    assert_heavy_hitter_estimates(spark, write_tables(tmp_path, raw_deliveries=log))
