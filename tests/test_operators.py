"""The ordered-statistics operator against brute force, and the shape of the plans it makes."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordersight.operators import ordering as O
from ordersight.plans import customers, delivery, profile, revenue
from ordersight.sources.tables import read_orders

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.integers(-300, 300), st.sampled_from([0, 5, 5, 5, 1_000_000]))),
    min_size=1,
    max_size=60,
)


def frame(spark, rows):
    return spark.createDataFrame([(g, Decimal(v) / 100) for g, v in rows], "g string, v decimal(20,2)")


def interpolated(sorted_vals, p):
    pos = Decimal(str(p)) * (len(sorted_vals) - 1)
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=values)
def test_prefix_counts_match_brute_force(spark, rows):
    df = frame(spark, rows)
    got = {(r.g, r.v): (r.n, r.below, r.group_rows, r.sum_below, r.group_sum) for r in O.value_counts_with_prefix(df, "v", ["g"], with_sums=True).collect()}
    for (g, v), (n, below, total, sum_below, group_sum) in got.items():
        vals = [Decimal(x) / 100 for gg, x in rows if gg == g]
        assert n == sum(1 for x in vals if x == v)
        assert below == sum(1 for x in vals if x < v)
        assert total == len(vals)
        assert sum_below == sum((x for x in vals if x < v), Decimal(0))
        assert group_sum == sum(vals, Decimal(0))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=values)
def test_exact_percentiles_and_cut_offs_match_brute_force(spark, rows):
    df = frame(spark, rows)
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r.g: r for r in O.exact_percentiles(df, "v", probs, ["g"]).collect()}
    cuts = {r.g: r for r in O.cut_off_values(df, "v", probs, ["g"]).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(Decimal(x) / 100 for gg, x in rows if gg == g)
        for name, p in probs.items():
            exact = interpolated(vals, p)
            assert getattr(got[g], name) == exact
            cut = getattr(cuts[g], name)
            assert all((x >= exact) == (x >= cut) for x in vals)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(1, 40), tiles=st.integers(1, 6))
def test_tiles_match_ntile(spark, n, tiles):
    df = spark.range(n).select("id")
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    out = df.select(
        F.ntile(tiles).over(Window.orderBy("id")).alias("expected"),
        O.tile_of_position(F.col("id"), F.lit(n), tiles).alias("got"),
    ).collect()
    assert all(r.expected == r.got for r in out)
    for t in range(1, tiles + 1):
        lo, hi = O.tile_bounds(t, F.lit(n), tiles)
        start, end = spark.range(1).select(lo, hi).first()
        assert end - start == sum(1 for r in out if r.expected == t)


def test_bucket_is_monotone(spark):
    from pyspark.sql import functions as F

    raw = [-5e9, -1000.5, -1.0, -0.01, 0.0, 0.01, 0.02, 0.99, 1.0, 1.01, 2.0, 99.99, 100.0, 1e6, 9.99e9]
    df = spark.createDataFrame([(Decimal(str(x)),) for x in raw], "v decimal(20,2)")
    buckets = [r.b for r in df.orderBy("v").select(O.value_bucket(F.col("v")).alias("b")).collect()]
    assert buckets == sorted(buckets)


def _plan_nodes(jplan):
    nodes = [jplan]
    children = jplan.children()
    for i in range(children.size()):
        nodes += _plan_nodes(children.apply(i))
    return nodes


def _unpartitioned_window_inputs(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        out = []
        for node in _plan_nodes(plan):
            if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
                out.append(node.child().output().toString())
        return out
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize("fn", [customers.customer_ltv_ranking, customers.customer_pareto, customers.ltv_quartile_summary, customers.spending_tiers, customers.customer_value_stats, profile.summary_statistics])
def test_no_global_window_over_rows(spark, small_dir, fn):
    for inputs in _unpartitioned_window_inputs(fn(read_orders(spark, small_dir))):
        assert "_coarse" in inputs and "customer_id" not in inputs and "order_id" not in inputs, inputs


@pytest.mark.parametrize("fn", [revenue.monthly_revenue_trend, delivery.category_performance, customers.customer_ltv_ranking, customers.cohort_retention, profile.summary_statistics])
def test_no_python_evaluation(spark, small_dir, fn):
    plan = fn(read_orders(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = revenue.monthly_revenue_trend(read_orders(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_date:date,order_value:decimal(10,2)>" in plan


def test_filters_reach_the_scan(spark, small_dir):
    orders = read_orders(spark, small_dir).where("order_date >= DATE'2024-01-01'")
    plan = delivery.kpi_summary(orders)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-01-01)]" in plan


def test_point_mass_of_a_third_of_rows(spark):
    from pyspark.sql import functions as F

    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(Decimal("9.99"))).otherwise((F.col("id") / 100).cast("decimal(20,2)")).alias("v"))
    vals = sorted(Decimal(r.v) for r in df.collect())
    stats = {r.v: (r.n, r.below) for r in O.value_counts_with_prefix(df, "v").collect()}
    assert stats[Decimal("9.99")] == (vals.count(Decimal("9.99")), sum(1 for x in vals if x < Decimal("9.99")))
    got = O.exact_percentiles(df, "v", {"p50": 0.5, "p90": 0.9}).first()
    assert got.p50 == interpolated(vals, 0.5) and got.p90 == interpolated(vals, 0.9)


@pytest.mark.parametrize("fn", [customers.customer_ltv_ranking, customers.ltv_quartile_summary, profile.summary_statistics, delivery.kpi_summary])
def test_results_do_not_depend_on_partitioning(spark, small_dir, fn):
    from tests.compare import normalised

    orders = read_orders(spark, small_dir)
    one = normalised([tuple(r) for r in fn(orders.coalesce(1)).collect()], 4)
    many = normalised([tuple(r) for r in fn(orders.repartition(13, "order_date")).collect()], 4)
    assert one == many
