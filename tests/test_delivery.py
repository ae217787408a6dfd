from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ordersight.plans import delivery as D
from ordersight.sources.tables import ORDER_SCHEMA, read_orders
from tests.compare import assert_same

CASES = [
    (D.category_performance, D.CATEGORY_PERFORMANCE_SQL),
    (D.category_scorecard, D.CATEGORY_SCORECARD_SQL),
    (D.payment_delivery_deviation, D.PAYMENT_DELIVERY_DEVIATION_SQL),
    (D.payment_analysis_view, D.PAYMENT_ANALYSIS_VIEW_SQL),
    (D.delivery_failure_heatmap, D.DELIVERY_FAILURE_HEATMAP_SQL),
    (D.category_failure_trend, D.CATEGORY_FAILURE_TREND_SQL),
    (D.worst_failure_months, D.WORST_FAILURE_MONTHS_SQL),
    (D.category_payment_failure_matrix, D.CATEGORY_PAYMENT_FAILURE_MATRIX_SQL),
    (D.monthly_failure_rate, D.MONTHLY_FAILURE_RATE_SQL),
    (D.delivery_rate_by_category, D.DELIVERY_RATE_BY_CATEGORY_SQL),
    (D.delivery_rate_by_payment, D.DELIVERY_RATE_BY_PAYMENT_SQL),
    (D.delivery_status_distribution, D.DELIVERY_STATUS_DISTRIBUTION_SQL),
    (D.revenue_by_delivery_status, D.REVENUE_BY_DELIVERY_STATUS_SQL),
    (D.kpi_summary, D.KPI_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(read_orders(spark, tables)), sql, tables)


def orders_of(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(order_id=i + 1, customer_id=1, order_date=datetime.date(2023, 1, 1), product_category="A", order_value=Decimal("1.00"), payment_method="Card", delivered=1)
        d.update(r)
        full.append(tuple(d[f.name] for f in ORDER_SCHEMA.fields))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_risk_rank_ties_leave_a_gap(spark):
    shape = {"a": (9, 207), "b": (8, 202), "c": (11, 211), "d": (9, 190), "e": (9, 190)}
    rows = []
    for cat, (failed, total) in shape.items():
        rows += [dict(product_category=cat, delivered=0 if i < failed else 1) for i in range(total)]
    out = {r.product_category: r for r in D.category_performance(orders_of(spark, rows)).collect()}
    assert [out[c].delivery_rate_pct for c in "abcde"] == [95.7, 96.0, 94.8, 95.3, 95.3]
    assert [out[c].delivery_risk_rank for c in "abcde"] == [4, 5, 1, 2, 2]


def test_two_payment_baselines(spark):
    rows = [dict(payment_method="A") for _ in range(9)] + [dict(payment_method="B", delivered=0)]
    q5 = {r.payment_method: r.vs_average_pct for r in D.payment_delivery_deviation(orders_of(spark, rows)).collect()}
    v4 = {r.payment_method: r.vs_avg_pct for r in D.payment_analysis_view(orders_of(spark, rows)).collect()}
    assert q5 == {"A": 10.0, "B": -90.0}
    assert v4 == {"A": 50.0, "B": -50.0}


def test_kpi_on_empty_table(spark):
    r = D.kpi_summary(orders_of(spark, [])).first()
    assert r.total_orders == 0 and r.total_customers == 0
    assert r.total_revenue is None and r.total_failed_deliveries is None and r.total_revenue_at_risk is None


def test_one_status_only(spark):
    orders = orders_of(spark, [dict() for _ in range(3)])
    dist = {r.status: (r.orders, r.pct) for r in D.delivery_status_distribution(orders).collect()}
    assert dist == {"Delivered": (3, 100.0), "Not Delivered": (0, 0.0)}
    assert [r.status for r in D.revenue_by_delivery_status(orders).collect()] == ["Delivered"]
    assert str(D.kpi_summary(orders).first().total_revenue_at_risk) == "0.00"


def test_failure_trend_skips_months_without_orders(spark):
    jan, mar = datetime.date(2023, 1, 5), datetime.date(2023, 3, 9)
    rows = [dict(order_date=jan, delivered=0), dict(order_date=jan), dict(order_date=mar), dict(order_date=mar, product_category="B", delivered=0)]
    out = [(r.product_category, r.year_month, r.failure_rate_pct, r.previous_failure_rate_pct, r.change_pct_points) for r in D.category_failure_trend(orders_of(spark, rows)).collect()]
    assert out == [("A", "2023-01", 50.0, None, None), ("A", "2023-03", 0.0, 50.0, -50.0), ("B", "2023-03", 100.0, None, None)]
