"""Connected components of a graph held in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``) that is not the smallest of its component.

    Alternates two steps until nothing changes: every node's larger neighbours are
    hung under its smallest neighbour, then its smaller ones are.  Each step groups and
    joins by node, so no component is ever gathered in one place, and the number of
    steps grows with the logarithm of the graph's size.
    """
    columns = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = materialize(links.select(*columns).filter("node != root").distinct())
    state = None
    while state != (state := _fingerprint(edges)):
        both = edges.select("node", F.col("root").alias("other")).unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = materialize(small.unionAll(least.select("node", F.col("least").alias("root"))).distinct())
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
