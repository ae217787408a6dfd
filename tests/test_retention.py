"""Customers coming back, failure hotspots, case files and order history."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ordersight.plans import forecast, hotspots, retention
from ordersight.sources import history
from ordersight.sources.tables import read_orders
from tests.compare import assert_same
from tests.test_delivery import orders_of
from tests.test_workbooks import HEADER, workbook_bytes

D = datetime.date


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (retention.customer_rfm_scores, retention.CUSTOMER_RFM_SCORES_SQL),
        (retention.revenue_change_drivers, retention.REVENUE_CHANGE_DRIVERS_SQL),
        (retention.reorder_after_failure, retention.REORDER_AFTER_FAILURE_SQL),
        (hotspots.delivery_failure_hotspots, hotspots.DELIVERY_FAILURE_HOTSPOTS_SQL),
    ],
)
def test_matches_sql(spark, request, which, analysis, sql):
    tables = request.getfixturevalue(which)
    assert_same(analysis(read_orders(spark, tables)), sql, tables, digits=4)


def _order(order_id, customer_id, day, value="10.00", delivered=1):
    return dict(order_id=order_id, customer_id=customer_id, order_date=day, order_value=Decimal(value), delivered=delivered)


def test_drivers_add_up_over_a_month_without_orders(spark):
    # January, then March: customer 1 grows, 2 lapses, 3 is new; in April 2 returns and the others lapse.
    rows = [_order(1, 1, D(2024, 1, 5)), _order(2, 2, D(2024, 1, 6), "4.00"), _order(3, 1, D(2024, 3, 1), "12.50"), _order(4, 3, D(2024, 3, 2), "1.00"), _order(5, 2, D(2024, 4, 1), "0.00")]
    got = [tuple(map(str, r)) for r in retention.revenue_change_drivers(orders_of(spark, rows)).collect()]
    assert got == [
        ("2024-01-01", "14.00", "14.00", "14.00", "0.00", "0.00", "0.00", "0.00"),
        ("2024-03-01", "13.50", "-0.50", "1.00", "0.00", "2.50", "0.00", "-4.00"),
        ("2024-04-01", "0.00", "-13.50", "0.00", "0.00", "0.00", "0.00", "-13.50"),
    ]


def test_reorders_within_the_window_only(spark):
    rows = [
        _order(1, 1, D(2024, 1, 1), delivered=0), _order(1, 1, D(2024, 1, 1), delivered=0),
        _order(2, 1, D(2024, 1, 11)), _order(3, 2, D(2024, 1, 1)), _order(4, 2, D(2024, 1, 12)), _order(5, 3, D(2024, 1, 21)),
    ]
    got = [tuple(r) for r in retention.reorder_after_failure(orders_of(spark, rows), days=10).collect()]
    assert got == [("New", "Delivered", 1, 0, 0.0, None), ("New", "Not Delivered", 1, 1, 100.0, 10.0), ("Returning", "Delivered", 1, 0, 0.0, None)]


def test_empty_table(spark):
    empty = orders_of(spark, [_order(1, 1, D(2024, 1, 1))]).limit(0)
    for analysis in (retention.customer_rfm_scores, retention.revenue_change_drivers, retention.reorder_after_failure, hotspots.delivery_failure_hotspots, forecast.customer_reorder_forecast):
        assert analysis(empty).collect() == []


def _area(rows, score) -> float:
    """The chance that a customer who reordered scores higher than one who did not, by comparing every pair."""
    yes, no = [score(r) for r in rows if r.reordered], [score(r) for r in rows if not r.reordered]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_beats_the_last_order_date(spark, sf_dir):
    rows = forecast.customer_reorder_forecast(read_orders(spark, sf_dir)).collect()
    assert _area(rows, lambda r: r.reorder_chance) > _area(rows, lambda r: r.last_order_date) + 0.02
    happened = sum(r.reordered for r in rows)
    assert abs(sum(r.reorder_chance for r in rows) - happened) < 0.2 * happened


def test_history_follows_landing_order(spark, tmp_path):
    # Made-up exports: order 1 fails, then arrives, then is reported unchanged, then fails again.
    def book(*flags):
        return workbook_bytes(HEADER, [["1", "7", "2024-01-01", "Garden", "10.00", "Card", flag] for flag in flags])

    files = [("b.xlsx", 3, book("1")), ("a.xlsx", 1, book("0", "0")), ("c.xlsx", 2, book("1", "5")), ("d.xlsx", 4, book("1", "0")), ("e.xlsx", 5, b"junk")]
    listing = spark.createDataFrame(
        [(name, datetime.datetime(2024, 1, day), len(data), bytearray(data)) for name, day, data in files], "path string, modification_time timestamp, length long, content binary"
    )
    for _ in range(2):
        got = history.keep_order_history(spark, listing, "history_test", str(tmp_path / "history")).orderBy("version").collect()
        assert [(r.version, r.delivered, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [(1, 0, 1, 2), (2, 1, 2, 4), (3, 0, 4, None)]
    assert [(r.source_file, r.failed_rules) for r in spark.table("history_test_quarantine").collect()] == [("c.xlsx", ["delivered_in_0_1"])]
    assert [r.path for r in spark.table("history_test_unreadable").collect()] == ["e.xlsx"]
