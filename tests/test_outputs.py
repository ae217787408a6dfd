from __future__ import annotations

import os
import uuid

import pytest

from ordersight.plans import customers, delivery, revenue, views
from ordersight.sources import layout
from ordersight.sources.tables import read_orders, table_path
from tests.compare import assert_same, normalised
from tests.test_delivery import orders_of


def _multiset(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["odd_dir"])
def test_month_layout_round_trip(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    orders = read_orders(spark, tables)
    path = str(tmp_path / "by_month")
    layout.write_by_month(orders, path, partitions=8)
    assert _multiset(layout.read_back_orders(spark, path)) == _multiset(orders)
    summary = layout.month_file_summary(spark, path)
    assert_same(summary.select("order_month", "rows"), layout.WRITE_ORDERS_BY_MONTH_SQL, tables)
    assert all(r.files >= 1 for r in summary.collect())
    months = sorted(d for d in os.listdir(path) if d.startswith("order_month="))
    assert len(months) == summary.count()


def test_files_sorted_by_date_then_customer(spark, tmp_path, odd_dir):
    path = str(tmp_path / "sorted")
    layout.write_by_month(read_orders(spark, odd_dir), path, partitions=8)
    import pyarrow.parquet as pq

    month_dir = os.path.join(path, sorted(d for d in os.listdir(path) if d.startswith("order_month="))[0])
    for name in os.listdir(month_dir):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(month_dir, name)).select(["order_date", "customer_id"]).to_pylist()
            keys = [(r["order_date"], r["customer_id"]) for r in t]
            assert keys == sorted(keys)


def test_month_layout_prunes_partitions(spark, tmp_path, small_dir):
    path = str(tmp_path / "prune")
    layout.write_by_month(read_orders(spark, small_dir), path, partitions=4)
    plan = layout.read_by_month(spark, path).where("order_month = DATE'2024-01-01' AND customer_id = 15000000001")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "PushedFilters" in plan


def test_publish_views_and_csv(spark, tmp_path, small_dir):
    orders = read_orders(spark, small_dir)
    counts = {r.view_name: r.rows for r in views.publish_dashboard_views(spark, views.stored_file(table_path(small_dir, "shop_orders")), str(tmp_path / "csv")).collect()}
    assert set(counts) == {"v_revenue_trend", "v_category_scorecard", "v_delivery_heatmap", "v_payment_analysis", "v_customer_cohort", "v_customer_ltv_segments", "v_kpi_summary"}
    assert counts["v_kpi_summary"] == 1
    assert counts["v_revenue_trend"] == revenue.monthly_revenue_trend(orders).count()
    assert counts["v_customer_ltv_segments"] == customers.customer_spending(orders).count()
    assert "rolling_avg_3m" in spark.table("v_revenue_trend").columns
    from tests.compare import duck

    assert dict(duck(small_dir).execute(views.PUBLISH_DASHBOARD_VIEWS_SQL).fetchall()) == counts
    header = open([os.path.join(tmp_path / "csv" / "v_kpi_summary", f) for f in os.listdir(tmp_path / "csv" / "v_kpi_summary") if f.endswith(".csv")][0]).readline().strip()
    assert header.split(",") == delivery.kpi_summary(orders).columns


def test_views_read_the_current_table(spark, tmp_path):
    from ordersight.sources import load

    name = f"orders_{uuid.uuid4().hex[:8]}"
    load.create_order_table(spark, name, str(tmp_path / name))
    load.replace_contents(orders_of(spark, [dict(order_id=1)]), name)
    views.register_views(spark, name)
    assert spark.table("v_kpi_summary").first().total_orders == 1
    load.replace_contents(orders_of(spark, [dict(order_id=2), dict(order_id=3)]), name)
    assert spark.table("v_kpi_summary").first().total_orders == 2
    assert spark.table("v_customer_ltv_segments").count() == 1


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_views_equal_the_analyses(spark, request, which):
    tables = request.getfixturevalue(which)
    orders = read_orders(spark, tables)
    views.register_views(spark, views.stored_file(table_path(tables, "shop_orders")))
    expected = {
        "v_revenue_trend": revenue.monthly_revenue_trend(orders).withColumnRenamed("revenue_3m_rolling_avg", "rolling_avg_3m"),
        "v_category_scorecard": delivery.category_scorecard(orders),
        "v_delivery_heatmap": delivery.delivery_failure_heatmap(orders),
        "v_payment_analysis": delivery.payment_analysis_view(orders),
        "v_customer_cohort": customers.cohort_retention(orders),
        "v_customer_ltv_segments": customers.customer_ltv_segments(orders),
        "v_kpi_summary": delivery.kpi_summary(orders),
    }
    assert list(expected) == list(views.DASHBOARD_VIEWS)
    for name, analysis in expected.items():
        view = spark.table(name)
        assert view.dtypes == analysis.dtypes, name
        assert _multiset(view) == _multiset(analysis), name


def test_views_of_an_empty_table(spark):
    orders_of(spark, []).createOrReplaceTempView("no_orders")
    views.register_views(spark, "no_orders")
    assert tuple(spark.table("v_kpi_summary").first()) == (0, 0) + (None,) * 5
    assert all(spark.table(name).isEmpty() for name in views.DASHBOARD_VIEWS if name != "v_kpi_summary")


def test_dashboard_database_serves_other_sessions(spark, small_dir):
    from ordersight import jobs
    from ordersight.sources import load

    name = f"dashboard_{uuid.uuid4().hex[:8]}"
    first = jobs.dashboard_database_build(spark, small_dir, name).collect()
    stored = spark.table(f"{name}.shop_orders")
    assert {r.total_orders for r in first} == {None, stored.count()}
    assert {r.total_revenue for r in first} == {None, stored.groupBy().sum("order_value").first()[0]}
    assert jobs.dashboard_database_build(spark, small_dir, name).collect() == first
    load.replace_contents(orders_of(spark, [dict(order_id=1), dict(order_id=2)]), f"{name}.shop_orders")
    assert spark.newSession().table(f"{name}.v_kpi_summary").first().total_orders == 2


def test_copies_of_one_row_are_split_over_files(spark, tmp_path):
    one = orders_of(spark, [dict(order_id=1)])
    many = one
    for _ in range(10):
        many = many.unionByName(many)
    path = str(tmp_path / "copies")
    layout.write_by_month(many.repartition(4), path, partitions=4)
    summary = layout.month_file_summary(spark, path).first()
    assert summary.rows == 1024 and summary.files >= 2
