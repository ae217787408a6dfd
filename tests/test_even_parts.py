"""Steps whose memory grows with the rows of a task get their rows in even parts, however large the stored files are."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersight.operators.stage import in_even_parts
from ordersight.plans import model, profile, retention, suspects
from ordersight.sources.tables import read_orders


def _dealt(df) -> bool:
    return "RebalancePartitions" in df._jdf.queryExecution().optimizedPlan().toString()


def test_one_large_part_becomes_many(spark, odd_dir):
    orders = read_orders(spark, odd_dir).coalesce(1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        dealt = in_even_parts(orders)
        assert dealt.rdd.getNumPartitions() > 1
        assert dealt.columns == orders.columns
        assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, orders.collect()))
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("told_apart", [profile.duplicate_rows, profile.deduplicate_orders, retention.reorder_after_failure, suspects.suspected_double_orders])
def test_rows_are_told_apart_in_even_parts(spark, odd_dir, told_apart):
    assert _dealt(told_apart(read_orders(spark, odd_dir)))


def test_failure_model_learns_from_even_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_PART", 500)
    fitted = model.fit_failure_model(read_orders(spark, small_dir))
    parts = [r["count"] for r in fitted.stages[-1].summary.predictions.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 1 + sum(parts) // 500 > 1
    assert max(parts) < 2 * 500
