from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from ordersight.plans import distribution as X
from ordersight.plans import profile as P
from ordersight.sources.tables import read_orders, table_path
from tests.compare import assert_same
from tests.test_delivery import orders_of

CASES = [
    (P.order_preview, P.ORDER_PREVIEW_SQL),
    (P.deduplicate_orders, P.DEDUPLICATE_ORDERS_SQL),
    (P.duplicate_rows, P.DUPLICATE_ROWS_SQL),
    (P.missing_values, P.MISSING_VALUES_SQL),
    (P.summary_statistics, P.SUMMARY_STATISTICS_SQL),
    (P.payment_distribution, P.PAYMENT_DISTRIBUTION_SQL),
    (P.category_distribution, P.CATEGORY_DISTRIBUTION_SQL),
    (X.order_value_bands, X.ORDER_VALUE_BANDS_SQL),
    (X.order_value_histogram, X.ORDER_VALUE_HISTOGRAM_SQL),
    (X.order_value_boxplot, X.ORDER_VALUE_BOXPLOT_SQL),
    (X.order_value_outliers, X.ORDER_VALUE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(read_orders(spark, tables)), sql, tables, digits=4)


def values(spark, vals, **extra):
    return orders_of(spark, [dict(order_value=Decimal(v), order_id=i, **extra) for i, v in enumerate(vals)])


def test_null_rows_count_as_duplicates(spark):
    orders = orders_of(spark, [dict(order_id=1, payment_method=None), dict(order_id=1, payment_method=None), dict(order_id=2)])
    r = P.duplicate_rows(orders).first()
    assert (r.duplicate_rows, r.total_rows, r.total_columns) == (1, 3, 7)
    assert P.deduplicate_orders(orders).count() == 2


def test_interpolated_quartiles(spark):
    out = {r.column_name: r for r in P.summary_statistics(values(spark, ["1.00", "2.00", "3.00", "10.00"])).collect()}
    assert out["order_value"].p25 == 1.75 and out["order_value"].p50 == 2.5
    assert out["order_date"].std is None


def test_histogram_edges(spark):
    out = X.order_value_histogram(values(spark, ["0.00", "1.00", "10.00"]), bins=5).collect()
    assert [r.orders for r in out] == [2, 0, 0, 0, 1]
    const = X.order_value_histogram(values(spark, ["5.00", "5.00"])).collect()
    assert const[0].lower == 4.5 and const[-1].upper == 5.5 and sum(r.orders for r in const) == 2


def test_box_plot_outlier(spark):
    r = X.order_value_boxplot(values(spark, ["1.00", "2.00", "3.00", "4.00", "100.00"])).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert [str(o.order_value) for o in X.order_value_outliers(values(spark, ["1.00", "2.00", "3.00", "4.00", "100.00"])).collect()] == ["100.00"]


def test_bands_from_the_top(spark):
    out = {r.value_band: r.orders for r in X.order_value_bands(values(spark, [f"{i}.00" for i in range(1, 1001)])).collect()}
    assert out == {"Top 10% — High Value": 100, "Q4 — Above Average": 150, "Q3 — Average": 250, "Q2 — Below Average": 250, "Q1 — Low Value": 250}
    const = X.order_value_bands(values(spark, ["5.00"] * 4)).collect()
    assert [r.value_band for r in const] == ["Top 10% — High Value"]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_percentiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    vals = sorted(float(r.order_value) for r in read_orders(spark, tables).select("order_value").collect())
    n = len(vals)
    import bisect

    for r in X.approx_order_value_percentiles(read_orders(spark, tables)).collect():
        v = float(r.value)
        at_most = bisect.bisect_right(vals, v)
        at_least = n - bisect.bisect_left(vals, v)
        assert at_most >= r.percentile * n - 0.001 * n
        assert at_least >= (1 - r.percentile) * n - 0.001 * n
        assert v in set(vals)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_unique_customers_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(
        duckdb.sql(f"SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM read_parquet('{table_path(tables, 'shop_orders')}') GROUP BY 1").fetchall()
    )
    got = X.approx_monthly_unique_customers(read_orders(spark, tables)).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.year_month]
        assert abs(r.approx_customers - e) <= 0.05 * e
        if e == 1:
            assert r.approx_customers == 1


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_bands_consistent_with_their_cut_offs(spark, request, which):
    tables = request.getfixturevalue(which)
    got = X.approx_order_value_bands(read_orders(spark, tables)).collect()
    cuts = {r.value_band: r.lower_bound for r in got}
    order = [label for label, _ in X.ORDER_VALUE_BANDS]
    present = [cuts[b] for b in order if b in cuts]
    assert present == sorted(present, reverse=True)
    con = duckdb.connect()
    path = table_path(tables, "shop_orders")
    for r in got:
        hi_labels = [b for b in order if b in cuts and order.index(b) < order.index(r.value_band)] if r.value_band in order else [b for b in order if b in cuts]
        upper = min((cuts[b] for b in hi_labels), default=None)
        cond = []
        if r.lower_bound is not None:
            cond.append(f"order_value >= {r.lower_bound}")
        if upper is not None:
            cond.append(f"order_value < {upper}")
        where = " AND ".join(cond) or "TRUE"
        n, total = con.execute(f"SELECT count(*), sum(order_value) FROM read_parquet('{path}') WHERE {where}").fetchall()[0]
        assert r.orders == n and r.total_revenue == total


def test_value_on_the_fence_is_no_outlier(spark):
    values = ["1.00", "48.63", "48.63", "90.00", "130.79", "130.79", "254.03"]
    orders = orders_of(spark, [dict(order_id=i, order_value=Decimal(v)) for i, v in enumerate(values)])
    box = X.order_value_boxplot(orders).first()
    assert (box.q1, box.q3, box.whisker_high, box.outliers) == (48.63, 130.79, 254.03, 0)
    assert X.order_value_outliers(orders).count() == 0


def test_mean_of_very_large_ids(spark):
    ids = [5 * 10**18, 5 * 10**18 + 2]
    rows = {r.column_name: r for r in P.summary_statistics(orders_of(spark, [dict(order_id=i) for i in ids])).collect()}
    assert rows["order_id"].mean == float(5 * 10**18 + 1)
