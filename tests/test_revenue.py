from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ordersight.plans import revenue as R
from ordersight.sources.tables import ORDER_SCHEMA, read_orders
from tests.compare import assert_same

CASES = [
    (R.monthly_revenue_trend, R.MONTHLY_REVENUE_TREND_SQL),
    (R.weekday_pattern, R.WEEKDAY_PATTERN_SQL),
    (R.daily_sales, R.DAILY_SALES_SQL),
    (R.daily_revenue_stats, R.DAILY_REVENUE_STATS_SQL),
    (R.monthly_summary, R.MONTHLY_SUMMARY_SQL),
    (R.revenue_by_payment, R.REVENUE_BY_PAYMENT_SQL),
    (R.revenue_by_category, R.REVENUE_BY_CATEGORY_SQL),
    (R.date_coverage, R.DATE_COVERAGE_SQL),
    (R.revenue_loss_share, R.REVENUE_LOSS_SHARE_SQL),
    (R.monthly_category_revenue, R.MONTHLY_CATEGORY_REVENUE_SQL),
    (R.revenue_stats, R.REVENUE_STATS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(read_orders(spark, tables)), sql, tables)


def _orders(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(order_id=i + 1, customer_id=1, order_date=datetime.date(2023, 1, 1), product_category="A", order_value=Decimal("1.00"), payment_method="Card", delivered=1)
        d.update(r)
        full.append(tuple(d[f.name] for f in ORDER_SCHEMA.fields))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_trend_published_rounding(spark):
    values = ["1374.87", "1753.03", "1619.85", "1301.37"]
    rows = [dict(order_date=datetime.date(2023, m + 1, 5), order_value=Decimal(v)) for m, v in enumerate(values)]
    out = R.monthly_revenue_trend(_orders(spark, rows)).collect()
    assert [str(r.revenue_3m_rolling_avg) for r in out] == ["1374.87", "1563.95", "1582.58", "1558.08"]
    assert [r.mom_growth_pct for r in out] == [None, 27.5, -7.6, -19.7]


def test_trend_skips_empty_months_and_zero_revenue(spark):
    rows = [
        dict(order_date=datetime.date(2023, 1, 5), order_value=Decimal("100.00")),
        dict(order_date=datetime.date(2023, 3, 5), order_value=Decimal("0.00")),
        dict(order_date=datetime.date(2023, 4, 5), order_value=Decimal("50.00")),
    ]
    out = R.monthly_revenue_trend(_orders(spark, rows)).collect()
    assert [str(r.revenue_3m_rolling_avg) for r in out] == ["100.00", "50.00", "50.00"]
    assert [r.mom_growth_pct for r in out] == [None, -100.0, None]


def test_weekday_shares(spark):
    start = datetime.date(2023, 1, 1)
    rows = [dict(order_date=start + datetime.timedelta(days=i)) for i in range(1000)]
    out = {r.day_of_week: r for r in R.weekday_pattern(_orders(spark, rows)).collect()}
    assert out["Sunday"].dow_number == 0 and out["Sunday"].total_orders == 143
    assert out["Saturday"].pct_of_all_orders == 14.2 and out["Monday"].pct_of_all_orders == 14.3


def test_revenue_stats_interpolated_median(spark):
    rows = [dict(order_value=Decimal(v)) for v in ["1.00", "2.00", "3.00", "10.00"]]
    r = R.revenue_stats(_orders(spark, rows)).first()
    assert str(r.median_order_value) == "2.50" and str(r.avg_order_value) == "4.00"


def test_mean_is_rounded_once(spark):
    rows = [dict(order_value=Decimal("0.01"), order_id=i) for i in range(10)] + [dict(order_value=Decimal("0.00"), order_id=100 + i) for i in range(11)]
    r = R.revenue_stats(_orders(spark, rows)).first()
    assert str(r.avg_order_value) == "0.00"
