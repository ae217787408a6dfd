"""Mix sources to target weights by temperature, in whole passes over each source.

Each source's weight is its share of all words to the power of one exponent: 1 keeps the
natural mix, 0 treats all sources alike.  The exponent is found by bisection, so that the
mix comes closest to even under two conditions: its entropy is at most a target, and no
source is repeated more often than a limit.

The weights are then realised within a word budget.  A source is used in whole passes, each
in its own random order, and one partial pass that ends where the source's budget does.  The
default budget is the smallest at which every source is used whole at least once.

The uses are dealt into blocks of about equal size.  Every source runs evenly through all of
them, so each block has about the target weights, and a training run that stops early has
seen the mix it was meant to.  Within a block, documents of all sources are shuffled.

Sources with a null name are one source.  Documents without words belong to it and take no
budget; they come in whole passes only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.stage import broadcast_if_small, materialize, number_rows

#: Binary logarithm of the buckets that a partial pass is cut into; only the bucket where the budget ends is sorted.
BUCKET_BITS = 12
#: Words in a block, about.
BLOCK_WORDS = 1_000_000


def _share_power(exponent: float):
    return F.pow("share", F.lit(float(exponent)))


def _measures(sources: DataFrame, exponent: float) -> tuple[float, float]:
    """(entropy in nats, passes over the most repeated source when the least repeated gets one) of the mix."""
    w = _share_power(exponent)
    row = sources.agg(F.sum(w).alias("z"), F.sum(w * F.log(w)).alias("l"), F.max(w / F.col("share")).alias("most"), F.min(w / F.col("share")).alias("least")).first()
    return math.log(row.z) - row.l / row.z, row.most / row.least


def find_exponent(sources: DataFrame, max_repeats: float, target_entropy: float | None = None, steps: int = 30) -> float:
    """The smallest exponent from 0 to 1 whose mix keeps to both limits.

    ``sources`` has each source's ``share``.  Entropy and repetition both fall as the
    exponent grows.  1 is returned if even the natural mix has more than the target entropy.
    """

    def allowed(exponent: float) -> bool:
        entropy, repeats = _measures(sources, exponent)
        return repeats <= max_repeats and (target_entropy is None or entropy <= target_entropy)

    low, high = 0.0, 1.0
    if sources.isEmpty() or allowed(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def _place(number: Column, seed: int) -> Column:
    """Where a row stands in pass ``number`` over its source: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64("row", number.cast("int"), F.lit(seed)), 1)


def _last_places(docs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """``name`` and ``last``: the place up to which a source's partial pass stays within ``rest`` words."""
    shift = 63 - BUCKET_BITS
    partial = docs.filter("n_words > 0").join(broadcast_if_small(quotas.filter("rest > 0")), F.col("source").eqNullSafe(F.col("name")))
    partial = partial.select("name", "rest", "n_words", _place(F.col("whole"), seed).alias("place"))
    partial = partial.withColumn("bucket", F.shiftrightunsigned("place", shift))
    filled = partial.groupBy("name", "rest", "bucket").agg(F.sum("n_words").alias("filled"))
    after = F.sum("filled").over(Window.partitionBy("name").orderBy("bucket"))
    cut = filled.withColumn("before", after - F.col("filled")).filter(F.col("before") + F.col("filled") > F.col("rest"))
    cut = cut.groupBy(F.col("name").alias("cut_name")).agg(F.min("bucket").alias("cut"), F.min("before").alias("before"))
    inside = partial.join(broadcast_if_small(materialize(cut)), F.col("name").eqNullSafe(F.col("cut_name")) & (F.col("bucket") == F.col("cut")))
    used = F.col("before") + F.sum("n_words").over(Window.partitionBy("name").orderBy("place"))
    fits = F.max(F.when(F.col("used") <= F.col("rest"), F.col("place")))
    return inside.withColumn("used", used).groupBy("name").agg(F.coalesce(fits, F.shiftleft(F.min("cut"), shift) - 1).alias("last"))


def _uses(docs: DataFrame, max_repeats: float, target_entropy: float | None, budget_words: float | None, block_words: int, seed: int) -> Callable[[DataFrame], DataFrame]:
    """Plan the mix of ``docs`` (``row``, ``source``, ``n_words``).

    The result repeats rows with these columns as the mix uses them and adds ``pass``, ``block`` and ``position``.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum("n_words").alias("size")).filter("size > 0"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shares = materialize(sizes.withColumn("share", F.col("size") / F.lit(max(total, 1))))
    exponent = find_exponent(shares, max_repeats, target_entropy)

    weight = _share_power(exponent)
    z, least = shares.agg(F.sum(weight), F.min(weight / F.col("size"))).first()
    budget = budget_words if budget_words is not None else (z / least if z else 0.0)
    passes = F.lit(float(budget)) * weight / F.lit(float(z or 1)) / F.col("size")
    # a hair more than the quota, so that a whole pass is not lost to rounding
    quotas = shares.select(F.col("source").alias("name"), "size", passes.alias("passes"), F.floor(passes + 1e-9).cast("int").alias("whole"))
    rest = F.floor((F.col("passes") - F.col("whole")) * F.col("size") + 1e-6)
    quotas = materialize(quotas.withColumn("rest", F.greatest(F.lit(0), rest)))
    last = _last_places(docs, quotas, seed).withColumnRenamed("name", "last_name")
    plan = quotas.join(last, F.col("name").eqNullSafe(F.col("last_name")), "left")
    last = F.when(F.col("rest") >= F.col("size"), F.lit(2**63 - 1)).otherwise(F.coalesce("last", F.lit(-1)))
    plan = materialize(plan.select("name", F.struct("passes", "whole", last.alias("last")).alias("plan")))

    blocks = max(1, math.ceil(budget / block_words))
    wordless = F.struct(F.lit(1.0).alias("passes"), F.lit(1).alias("whole"), F.lit(-1).cast("bigint").alias("last"))
    wanted = lambda number: (number < F.col("plan.whole")) | ((F.col("n_words") > 0) & (_place(number, seed) <= F.col("plan.last")))
    progress = (F.col("pass") + _place(F.col("pass"), seed) / F.lit(2.0**63)) / F.col("plan.passes")

    def repeat(rows: DataFrame) -> DataFrame:
        planned = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("name")), "left").withColumn("plan", F.coalesce("plan", wordless))
        used = planned.withColumn("pass", F.explode(F.filter(F.sequence(F.lit(0), F.col("plan.whole")), wanted)))
        used = used.withColumn("block", F.least(F.floor(progress * blocks), F.lit(blocks - 1)).cast("bigint"))
        return used.withColumn("position", _place(F.col("pass"), seed + 1)).drop("name", "plan")

    return repeat


def _n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("n_words")


def mix(
    documents: DataFrame, max_repeats: float = 4.0, target_entropy: float | None = None, budget_words: float | None = None, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """``(doc_id, source, n_words, pass, block, position)``: one row for each use of a document.

    Documents are used by ``block``, then ``position``; ``pass`` counts a document's uses from 0.
    """
    docs = materialize(documents.select("doc_id", "source", _n_words(), F.monotonically_increasing_id().alias("row")))
    return _uses(docs, max_repeats, target_entropy, budget_words, block_words, seed)(docs).drop("row")


def mixed_documents(
    documents: DataFrame, max_repeats: float = 4.0, target_entropy: float | None = None, budget_words: float | None = None, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """The documents as the mix uses them, repeats included, with ``mix_pass``, ``mix_block`` and ``mix_position``.

    Rows are told apart even if they share a ``doc_id`` or have none.
    """
    added = {"pass": "mix_pass", "block": "mix_block", "position": "mix_position"}
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in added.values()])
    rows = number_rows(documents.select(document.alias("document")), "row").select("document", "row", "document.source", "document.text")
    rows = rows.select("document", "row", "source", _n_words())
    used = _uses(materialize(rows.drop("document")), max_repeats, target_entropy, budget_words, block_words, seed)(rows)
    return used.select("document.*", *[F.col(c).alias(name) for c, name in added.items()])
