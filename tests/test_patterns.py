"""Odds, rules, double orders, month-end estimates, names and shared customers."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from ordersight import jobs
from ordersight.plans import association, month_end, names, reach, suspects
from ordersight.sources.tables import read_orders, read_raw_rows
from tests.compare import assert_same
from tests.test_delivery import orders_of

DAY = datetime.date(2024, 1, 1)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("analysis, sql", [
    (association.payment_failure_odds, association.PAYMENT_FAILURE_ODDS_SQL),
    (suspects.suspected_double_orders, suspects.SUSPECTED_DOUBLE_ORDERS_SQL),
])
def test_equals_sql(spark, request, tables, analysis, sql):
    tables = request.getfixturevalue(tables)
    assert_same(analysis(read_orders(spark, tables)), sql, tables)


def test_odds_hold_category_fixed(spark):
    """Card is used where deliveries fail anyway, yet fails no more than cash in either category."""
    counts = [("Glass", "Card", 40, 40), ("Glass", "Cash", 10, 10), ("Books", "Card", 1, 9), ("Books", "Cash", 10, 90)]
    flags = [(c, m, f) for c, m, bad, good in counts for f in [0] * bad + [1] * good]
    rows = [dict(order_id=i, order_date=DAY, product_category=c, payment_method=m, delivered=f) for i, (c, m, f) in enumerate(flags)]
    card = association.payment_failure_odds(orders_of(spark, rows)).filter("payment_method = 'Card'").first()
    assert card.plain_odds_ratio > 4 and card.odds_ratio == pytest.approx(1.0)
    assert card.odds_ratio_low < 1 < card.odds_ratio_high


def test_doubles_look_back_over_stretches(spark):
    days = [0, 7, 15, 15, 22, 29, 36, 43, 50, 57, 64, 72]
    rows = [dict(order_id=100 - i, customer_id=1, order_date=DAY + datetime.timedelta(days=d), order_value=Decimal("5.00")) for i, d in enumerate(days)]
    found = {r.order_id: (r.earlier_order_id, r.days_apart) for r in suspects.suspected_double_orders(orders_of(spark, rows + rows)).collect()}
    assert found == {99: (100, 7), 98: (97, 0), 96: (98, 7), **{i: (i + 1, 7) for i in range(90, 96)}}


def test_rules_equal_counting(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    baskets = defaultdict(set)
    for r in orders.select("customer_id", "product_category").distinct().collect():
        baskets[r.customer_id].add(r.product_category)
    having = Counter(frozenset(s) for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(b, n))
    least, total = max(Decimal("0.02") * len(baskets), 1), len(baskets)
    expected = {
        (" + ".join(sorted(s - {c})), len(s) - 1, c): (n, n / having[s - {c}], n / having[s - {c}] / (having[frozenset({c})] / total))
        for s, n in having.items() if n >= least and len(s) > 1 for c in s
    }
    found = {(r.if_bought, r.set_size, r.then_bought): (r.customers, r.confidence, r.lift) for r in association.category_purchase_rules(orders, 0.02).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_month_end_estimates_beat_the_month_before(spark, data_root):
    rows = jobs.month_end_revenue_forecast(spark, f"{data_root}/sf0.1").collect()
    judged = range(12, len(rows) - 1)
    error = sum(abs(rows[i].estimated_revenue - float(rows[i].revenue)) for i in judged)
    assert error < 0.6 * sum(abs(float(rows[i - 1].revenue - rows[i].revenue)) for i in judged)
    assert rows[0].past_error_pct is None and all(r.estimated_revenue >= r.known_revenue for r in rows)


def test_month_end_estimates_use_no_later_orders(spark, sf_dir):
    orders = read_orders(spark, sf_dir)
    last = lambda o: [(r.month, r.estimated_revenue) for r in month_end.month_end_revenue_forecast(o).collect()][-1]
    assert last(orders.filter("order_date <= '2024-05-10'")) == last(orders.filter("order_date < '2024-06-01'"))
    one = month_end.month_end_revenue_forecast(orders_of(spark, [dict(order_id=1, order_date=datetime.date(2024, 2, 20), order_value=Decimal("3.00"))])).collect()
    assert [(r.known_revenue, r.estimated_revenue, r.revenue) for r in one] == [(0, 0.0, 3)]
    assert month_end.month_end_revenue_forecast(orders.limit(0)).count() == 0


def test_names_take_the_most_frequent_form(spark):
    e = "e\u0301"  # decomposed
    spellings = [" caf" + e, "CAFÉ", "CAFÉ ", "café bar", "Café  Bar", None, " ", "", "cafe", "Cafe", "İX", "ix"]
    df = spark.createDataFrame([(i, s, s) for i, s in enumerate(spellings)], "id int, a string, b string")
    rows = names.harmonize_names(df, "a").orderBy("id").collect()
    assert [r.a for r in rows] == ["CAFÉ"] * 3 + ["Café Bar"] * 2 + [None] * 3 + ["Cafe"] * 2 + ["İX", "ix"]
    assert [r.b for r in rows] == spellings


def test_harmonizing_twice_changes_nothing(spark, odd_dir):
    raw = read_raw_rows(spark, odd_dir)
    once = names.harmonize_names(raw, "product_category", "payment_method").cache()
    assert once.count() == raw.count() and once.columns == raw.columns
    assert once.exceptAll(names.harmonize_names(once, "product_category", "payment_method")).count() == 0


def test_shared_customers_within_bounds(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    months = defaultdict(set)
    for r in read_orders(spark, tables).selectExpr("trunc(order_date, 'month') AS m", "customer_id AS c").distinct().collect():
        months[r.m].add(r.c)
    rows = jobs.shared_customers_by_month(spark, tables).collect()
    assert {(r.month, r.later_month) for r in rows} == set(combinations(sorted(months), 2))
    for r in rows:
        either, both = months[r.month] | months[r.later_month], months[r.month] & months[r.later_month]
        assert abs(r.all_customers - len(either)) <= 0.02 * len(either)
        assert abs(r.shared_customers - len(both)) <= 0.01 * len(either)
