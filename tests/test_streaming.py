from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ordersight import jobs
from ordersight.plans import delivery, revenue
from ordersight.sources.tables import ORDER_SCHEMA, read_orders, table_path
from ordersight.streaming import aggregates as S
from tests.compare import assert_same


def _land(spark, sf_dir, parts):
    """Split the stored order table, in stored order, into ``parts`` files for two landing rounds."""
    table = pq.read_table(table_path(sf_dir, "shop_orders"))
    landing = tempfile.mkdtemp(prefix="landing-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="part-"), f"orders_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return landing, files


def _move_in(landing, files):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,batch", [
    ("revenue", lambda o: revenue.monthly_revenue_trend(o).select("month", "revenue", "orders")),
    ("heatmap", delivery.delivery_failure_heatmap),
    ("kpi", delivery.kpi_summary),
    ("alerts", lambda o: S.repeated_failures(o.filter("delivered = 0").dropDuplicates(["order_id"]))),
])
def test_stream_with_restart_equals_batch(spark, odd_dir, job, batch):
    landing, files = _land(spark, odd_dir, 6)
    state = tempfile.mkdtemp(prefix="state-")
    out = tempfile.mkdtemp(prefix="snap-")
    keep = {"revenue": S.keep_monthly_revenue, "heatmap": S.keep_failure_heatmap, "kpi": S.keep_kpi_summary, "alerts": S.keep_failure_alerts}[job]
    _move_in(landing, files[:2])
    partial = keep(S.order_stream(spark, landing, max_files_per_trigger=1), state, out)
    assert partial.count() >= 1
    _move_in(landing, files[2:])
    final = keep(S.order_stream(spark, landing, max_files_per_trigger=2), state, out)
    expected = batch(read_orders(spark, odd_dir))
    assert final.columns == expected.columns
    assert _rows(final) == _rows(expected)
    again = keep(S.order_stream(spark, landing, max_files_per_trigger=2), state, out)
    assert _rows(again) == _rows(expected)


def test_empty_stream_gives_headline_zeros(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([], ORDER_SCHEMA).write.mode("append").parquet(os.path.join(landing, "none"))
    r = S.keep_kpi_summary(S.order_stream(spark, os.path.join(landing, "none")), tempfile.mkdtemp(), tempfile.mkdtemp()).first()
    assert r.total_orders == 0 and r.total_customers == 0 and r.total_revenue is None


@pytest.mark.parametrize("job, batch", [
    (jobs.revenue_trend_stream, lambda o: revenue.monthly_revenue_trend(o).select("month", "revenue", "orders")),
    (jobs.kpi_summary_stream, delivery.kpi_summary),
    (jobs.delivery_failure_heatmap_stream, delivery.delivery_failure_heatmap),
])
def test_stream_of_a_table_stored_as_a_folder(spark, odd_dir, tmp_path, job, batch):
    """The second run goes on from the first, after a file was added to the table."""
    orders = read_orders(spark, odd_dir)
    for part in (orders.filter("order_date < '2024-06-01'"), orders.filter("order_date >= '2024-06-01'")):
        part.coalesce(2).write.mode("append").parquet(table_path(str(tmp_path), "shop_orders"))
        assert _rows(job(spark, str(tmp_path))) == _rows(batch(read_orders(spark, str(tmp_path))))


def test_alerts_equal_sql(spark, sf_dir):
    assert_same(jobs.repeated_failure_alerts_stream(spark, sf_dir), S.REPEATED_FAILURE_ALERTS_SQL, sf_dir)


def test_late_failure_moves_an_alert(spark):
    def alerts(*days, **parameters):
        rows = [(i, 1, datetime.date(2024, 1, 1) + datetime.timedelta(days=d), Decimal("2.50")) for i, d in enumerate(days)]
        return [(r.alert_date.day, r.failed_orders) for r in S.repeated_failures(spark.createDataFrame(rows, S.FAILURES), **parameters).collect()]

    assert alerts(0, 31) == []
    assert alerts(0, 31, 20) == [(21, 3)]
    assert alerts(5, 5, days=0) == [(6, 2)]
    assert alerts(0, 3, 6, 9, min_failures=3, days=6) == [(7, 4)]
