from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ordersight.plans import customers as C
from ordersight.sources.tables import read_orders
from tests.compare import assert_same
from tests.test_delivery import orders_of

CASES = [
    (C.customer_spending, C.CUSTOMER_SPENDING_SQL),
    (C.top_customers, C.TOP_CUSTOMERS_SQL),
    (C.customer_overview, C.CUSTOMER_OVERVIEW_SQL),
    (C.customer_value_stats, C.CUSTOMER_VALUE_STATS_SQL),
    (C.customer_ltv_ranking, C.CUSTOMER_LTV_RANKING_SQL),
    (C.customer_pareto, C.CUSTOMER_PARETO_SQL),
    (C.top_customer_share, C.TOP_CUSTOMER_SHARE_SQL),
    (C.ltv_quartile_summary, C.LTV_QUARTILE_SUMMARY_SQL),
    (C.spending_tiers, C.SPENDING_TIERS_SQL),
    (C.customer_ltv_segments, C.CUSTOMER_LTV_SEGMENTS_SQL),
    (C.ltv_band_summary, C.LTV_BAND_SUMMARY_SQL),
    (C.cohort_retention, C.COHORT_RETENTION_SQL),
    (C.repeat_purchase_rate, C.REPEAT_PURCHASE_RATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(read_orders(spark, tables)), sql, tables)


def _spend(spark, amounts):
    rows = []
    for cust, value in amounts.items():
        rows.append(dict(customer_id=cust, order_value=Decimal(value)))
    return orders_of(spark, rows)


def test_ties_share_rank_and_cumulative(spark):
    orders = _spend(spark, {1: "50.00", 2: "20.00", 3: "20.00", 4: "10.00"})
    ranked = {r.customer_id: r for r in C.customer_ltv_ranking(orders).collect()}
    assert [ranked[c].revenue_rank for c in (1, 2, 3, 4)] == [1, 2, 2, 4]
    assert [ranked[c].revenue_quartile for c in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert [ranked[c].revenue_percentile for c in (1, 2, 3, 4)] == pytest.approx([1.0, 1 / 3, 1 / 3, 0.0])
    pareto = C.customer_pareto(orders).collect()
    assert [r.cumulative_revenue_pct for r in pareto] == [50.0, 90.0, 90.0, 100.0]
    cut = C.customer_pareto(orders, limit=2).collect()
    assert [r.customer_id for r in cut] == [1, 2] and [r.cumulative_revenue_pct for r in cut] == [50.0, 90.0]


def test_half_up_and_half_even_means(spark):
    rows = [dict(customer_id=7, order_value=Decimal("2.66")), dict(customer_id=7, order_value=Decimal("2.67"))]
    orders = orders_of(spark, rows)
    assert str(C.customer_ltv_ranking(orders).first().avg_order_value) == "2.67"
    assert str(C.customer_spending(orders).first().avg_order_value) == "2.66"


def test_quartile_tiles_uneven(spark):
    for n in (1, 2, 3, 5, 7, 9, 13):
        orders = _spend(spark, {i: f"{100 + i}.00" for i in range(n)})
        got = sorted((r.revenue_rank, r.revenue_quartile) for r in C.customer_ltv_ranking(orders).collect())
        size, extra = divmod(n, 4)
        expected = []
        for t in range(4):
            expected += [t + 1] * (size + (1 if t < extra else 0))
        assert [q for _, q in got] == expected, n


def test_tie_straddling_cuts_is_numbered_by_id(spark, monkeypatch):
    monkeypatch.setattr(C, "TIE_ID_RANGE", 3)
    amounts = {i: "5.00" for i in range(20)}
    amounts.update({100: "9.00", 101: "1.00"})
    orders = _spend(spark, amounts)
    ranked = C.customer_ltv_ranking(orders).collect()
    quartiles = sorted(r.revenue_quartile for r in ranked)
    assert quartiles == [1] * 6 + [2] * 6 + [3] * 5 + [4] * 5
    tied = [r.revenue_quartile for r in sorted(ranked, key=lambda r: r.customer_id) if r.total_revenue == Decimal("5.00")]
    assert tied == sorted(tied)
    assert {r.revenue_rank for r in ranked if r.total_revenue == Decimal("5.00")} == {2}
    summary = {r.revenue_quartile: r.customers for r in C.ltv_quartile_summary(orders).collect()}
    assert summary == {1: 6, 2: 6, 3: 5, 4: 5}


def test_constant_values_fall_in_top_band(spark):
    orders = _spend(spark, {i: "5.00" for i in range(8)})
    assert {r.value_band for r in C.customer_ltv_segments(orders).collect()} == {"1 — Top 10%"}
    assert {r.tier for r in C.spending_tiers(orders).collect()} == {"High"}


def test_cohort_year_boundary_offsets(spark):
    dates = [datetime.date(2023, 12, 31), datetime.date(2024, 1, 1), datetime.date(2024, 3, 1)]
    orders = orders_of(spark, [dict(customer_id=1, order_date=d) for d in dates])
    out = C.cohort_retention(orders).collect()
    assert [r.month_number for r in out] == [0, 1, 3]
    assert C.customer_ltv_ranking(orders).first().customer_lifespan_days == 61


def test_top_share_counts_whole_customers(spark):
    orders = _spend(spark, {i: f"{i + 1}.00" for i in range(10)})
    r = C.top_customer_share(orders).first()
    assert r.customers == 2 and str(r.revenue) == "19.00" and r.revenue_share_pct == 34.5


def test_repeat_purchase_window_and_copies(spark):
    d = datetime.date
    rows = [
        dict(order_id=1, customer_id=1, order_date=d(2024, 1, 1)),
        dict(order_id=1, customer_id=1, order_date=d(2024, 1, 1)),
        dict(order_id=2, customer_id=2, order_date=d(2024, 1, 5)),
        dict(order_id=3, customer_id=2, order_date=d(2024, 2, 4)),
        dict(order_id=4, customer_id=3, order_date=d(2024, 1, 9)),
        dict(order_id=5, customer_id=3, order_date=d(2024, 2, 9)),
    ]
    r = C.repeat_purchase_rate(orders_of(spark, rows)).collect()
    assert [(x.customers, x.repeat_customers, x.repeat_rate_pct) for x in r] == [(3, 1, 33.3)]
