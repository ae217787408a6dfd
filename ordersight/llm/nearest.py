"""Nearest neighbours by inner product, found along several shifted Hilbert curves.

Each ordering projects the vectors onto a few random directions, shifts them and numbers the
cells along a Hilbert curve, which keeps near points near in the order.  An ordering is
divided into ranges; a query looks at its own range and the neighbouring ones, which Spark
brings together.  A cell with more points than a range holds is dealt over several ranges, and
a query whose window touches one of them looks at all.  What the orderings find is merged and ranked by the exact inner product.

So that the largest inner product is also the shortest distance, every vector gets one more
component that brings it to the greatest length, and queries are stretched to it.

Equal vectors are one point with its smallest ids, so a vector that fills the table costs one
row per search.  Vectors that are null, zero, or hold null or non-finite components, take no
part; neither do those whose length in components isn't the most common one.  Rows that
repeat a ``vec_id`` with the same vector count once.

The wider the window, the surer the result: with 8 orderings and a window of a fifth of the
table, at least 9 in 10 of the true nearest are found even if the vectors have no structure
at all; clustered ones need far less.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize

ORDERINGS = 8
#: Share of the table that a query looks at in each ordering.
WINDOW = 0.2
#: Points that it looks at on either side, at least, however small the table.
LEAST_SIDE = 1024
#: Points in a range, at most on average.
RANGE_POINTS = 8192
_DIMENSIONS, _BITS = 6, 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell coordinates below ``2**bits``."""
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


def _keys(orderings: int, longest: float, query: bool):
    """The curve positions of each vector, one per ordering."""

    def keys(column: pa.Array) -> pa.Array:
        size = len(column[0]) if len(column) else 1
        x = np.asarray(column.flatten(), float).reshape(-1, size)
        square = (x**2).sum(1)
        if query:
            x = np.hstack((x * (longest / np.sqrt(square))[:, None], np.zeros((len(x), 1))))
        else:
            x = np.hstack((x, np.sqrt(np.maximum(longest**2 - square, 0))[:, None]))
        random = np.random.default_rng(11)
        found = []
        for _ in range(orderings):
            directions = np.linalg.qr(random.normal(size=(size + 1, min(_DIMENSIONS, size + 1))))[0]
            spread = 4 * longest / np.sqrt(size + 1)
            place = np.clip((x @ directions) / spread, -1, 1) * 0.35 + 0.35 + 0.3 * random.random(directions.shape[1])
            found.append(hilbert_keys((place * ((1 << _BITS) - 1)).astype(np.int64), _BITS))
        flat = np.stack(found, 1).reshape(-1) if found else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * orderings, pa.int32()), pa.array(flat))

    return keys


def _search(k: int):
    """The ``k`` best points for each query of a range, ties to the smaller id."""

    def search(key: tuple, points: pa.Table, queries: pa.Table) -> pa.Table:
        matrix = lambda column: np.asarray(column.combine_chunks().flatten(), float).reshape(len(column), -1)
        out = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        if points.num_rows and queries.num_rows:
            data, ids, asked, query_ids = matrix(points["v"]), points["point"].to_numpy(), matrix(queries["q_v"]), queries["q_query"].to_numpy()
            for at in range(0, len(asked), 256):
                scores = asked[at : at + 256] @ data.T
                for i, row in enumerate(scores):
                    least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                    near = np.flatnonzero(row >= least - 1e-9 * abs(least)) if len(row) > k else np.arange(len(row))
                    exact = (data[near] * asked[at + i]).sum(1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out[0].append(np.stack((np.full(len(best), query_ids[at + i]), ids[near[best]]), 1))
                    out[1].append(exact[best])
        pairs = np.concatenate(out[0])
        return pa.table({"query": pairs[:, 0], "point": pairs[:, 1], "score": np.concatenate(out[1])})

    return search


def _valid(vectors: DataFrame) -> DataFrame:
    v = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", v.alias("v")).filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
    rows = rows.filter(finite & F.exists("v", lambda x: x != 0))
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("v") == (size.size if size else 0))


class Ranges:
    """Ranges of each ordering between ``cuts``; a key that several cuts share has several ranges."""

    def __init__(self, cuts: list[list[int]]):
        last = lambda own, key: max(bisect_left(own, key), bisect_right(own, key) - 1)
        per_ordering = lambda lists: F.element_at(F.array(*[F.array(*map(F.lit, x)).cast("array<bigint>") for x in lists]), F.col("ordering") + 1)
        self.cuts = per_ordering(cuts)
        self.starts = per_ordering([[*(bisect_left(own, c) for c in own), len(own)] for own in cuts])
        self.ends = per_ordering([[*(last(own, c) for c in own), len(own)] for own in cuts])
        self.final = F.size(self.cuts)
        self.own = F.size(F.filter(self.cuts, lambda c: c < F.col("key")))

    def of_point(self) -> Column:
        """The range of a row with ``ordering``, ``key`` and ``point``."""
        shared = F.element_at(self.ends, self.own + 1) - self.own + 1
        holds = F.coalesce(F.try_element_at(self.cuts, self.own + 1) == F.col("key"), F.lit(False))
        return (self.own + F.when(holds, F.pmod(F.xxhash64("point"), shared)).otherwise(0)).cast("int")

    def of_query(self, reach: int) -> Column:
        """All ranges within ``reach`` of the cell of a row with ``ordering`` and ``key``, cells at the edge included whole."""
        holds = F.coalesce(F.try_element_at(self.cuts, self.own + 1) == F.col("key"), F.lit(False))
        end = F.when(holds, F.element_at(self.ends, self.own + 1)).otherwise(self.own)
        low = F.element_at(self.starts, (F.greatest(F.lit(0), self.own - reach) + 1).cast("int"))
        high = F.element_at(self.ends, (F.least(self.final, end + reach) + 1).cast("int"))
        return F.sequence(low.cast("int"), high.cast("int"))


def nearest(vectors: DataFrame, is_query, k: int = 20, orderings: int = ORDERINGS, window: float = WINDOW) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  A row is never its own neighbour.
    """
    rows = _valid(vectors)
    # k + 1 ids of a vector are enough: one may be the query itself
    first = rows.distinct().withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).filter(F.col("n") <= k + 1)
    points = materialize(first.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    asked = materialize(rows.filter(is_query).distinct().join(points.select("v", "point"), "v").select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = points.agg(F.count("*"), F.coalesce(F.max(length), F.lit(1.0))).first()

    ranges = max(1, -(-total // min(RANGE_POINTS, max(256, total // 32))))
    reach = int(np.ceil(max(LEAST_SIDE, window / 2 * total) / max(1, total / ranges)))
    ordered = lambda df, query: df.select("*", F.posexplode(F.arrow_udf(_keys(orderings, longest, query), "array<bigint>")("v")).alias("ordering", "key"))
    data = materialize(ordered(points.select("point", "v"), False))
    steps = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = {r.ordering: r.cuts for r in data.groupBy("ordering").agg(F.percentile_approx("key", steps, 100 * ranges).alias("cuts")).collect()}
    dealt = Ranges([cuts.get(o, [0])[: ranges - 1] for o in range(orderings)])

    data = data.withColumn("range", dealt.of_point())
    queries = points.select(F.col("point").alias("query"), "v").join(asked.select("query").distinct(), "query")
    queries = ordered(queries, True).withColumn("range", F.explode(dealt.of_query(reach)))
    pairs = (
        data.select("ordering", "range", "point", "v").groupBy("ordering", "range")
        .cogroup(queries.select(*[F.col(c).alias(f"q_{c}") for c in ("ordering", "range", "query", "v")]).groupBy("q_ordering", "q_range"))
        .applyInArrow(_search(k + 1), "query bigint, point bigint, score double")
    )
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    best = materialize(pairs.distinct().withColumn("n", F.row_number().over(by_query)).filter(F.col("n") <= k + 1).join(points.select("point", "ids"), "point"))
    ids = F.array_sort(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("vec_id"))))))
    lists = best.groupBy("query").agg(F.slice(ids, 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    found = asked.join(lists, "query").select("query_id", F.posexplode(others).alias("place", "other"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), F.col("other.vec_id").alias("vec_id"), (-F.col("other.minus")).alias("score"))
