"""Streams and dashboard views after the stored order file has been replaced."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ordersight import jobs
from tests.test_delivery import orders_of


def _store(spark, folder, orders: int) -> None:
    rows = [dict(order_id=i, customer_id=i, order_date=datetime.date(2024, 1, 1), order_value=Decimal("2.00")) for i in range(orders)]
    table = pa.Table.from_batches(orders_of(spark, rows).toArrow().to_batches())
    pq.write_table(table, f"{folder}/shop_orders.parquet")


def test_results_follow_a_replaced_file(spark, tmp_path):
    for orders in (3, 50):
        _store(spark, tmp_path, orders)
        jobs.publish_dashboard_views(spark, str(tmp_path)).collect()
        assert spark.table("v_kpi_summary").first()[0] == orders
        assert [r.orders for r in jobs.revenue_trend_stream(spark, str(tmp_path)).collect()] == [orders]
        assert jobs.kpi_summary_stream(spark, str(tmp_path)).first()[0] == orders


def test_published_views_follow_a_replaced_file(spark, tmp_path):
    _store(spark, tmp_path, 3)
    jobs.publish_dashboard_views(spark, str(tmp_path)).collect()
    _store(spark, tmp_path, 50)
    assert spark.table("v_kpi_summary").first().total_orders == 50
    assert spark.table("v_customer_ltv_segments").count() == 50
