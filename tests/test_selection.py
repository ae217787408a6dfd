"""Percentiles by digits against sorting."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from ordersight.operators.selection import whole_number_percentiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


def expected(values: list[int]) -> list[Fraction]:
    values = sorted(values)
    places = [Fraction(str(p)) * (len(values) - 1) for p in PROBS]
    return [values[int(p)] + (values[min(int(p) + 1, len(values) - 1)] - values[int(p)]) * (p - int(p)) for p in places]


def test_any_spread_of_ids(spark):
    rng = random.Random(8)
    columns = {
        "random": [rng.randint(-(1 << 63), (1 << 63) - 1) for _ in range(2000)],
        "from_time": [(1_700_000_000_000 + i * 37) << 20 | rng.getrandbits(20) for i in range(2000)],
        "dense": list(range(5, 2005)),
        "hot": [7] * 1500 + [rng.getrandbits(62) for _ in range(500)],
        "negative": [-rng.getrandbits(40) - 1 for _ in range(2000)],
        "same": [-3] * 2000,
        "extremes": [-(1 << 63), (1 << 63) - 1] * 1000,
    }
    rows = list(zip(*columns.values())) + [(None,) * len(columns)] * 3
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns)).withColumn("none", F.lit(None).cast("int"))
    found = whole_number_percentiles(df, {c: F.col(c) for c in df.columns}, PROBS)
    assert found.pop("none") == [None] * len(PROBS)
    assert found == {c: expected(v) for c, v in columns.items()}
