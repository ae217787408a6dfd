"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, held as a Spark table of edges.  A search state is a word, the position
reached in it, the trie node reached, and whether the one edit is spent.  States are joined with
the edges level by level; those that reach a node where a word of the right length ends have
found a neighbour.

Four things keep the table of states small:

* A word is looked up from both ends, each time with the edit in the part walked last.  Up to there the
  word follows its own path, so its states start at the edit.
* In sorted order a word shares its longest start with the word before or after it.  Behind that start no
  other word passes, so no edit begins there.
* An edge names how many letters are left to the end of its word, and states take only edges
  with the count they need.
* An edge spans the largest power of two of letters within that count, so a walk has as many levels
  as the count has bits set, and long words need few more than short ones.

No two words are compared because they share a node: a state meets at most one edge per letter
of the alphabet, however many words pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import new_output_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table, which takes less room than a checkpoint."""
    path = new_output_dir(df.sparkSession, "spelling")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _span(rest: Column) -> Column:
    """How many letters the next edge takes if ``rest`` are left."""
    return F.when(rest > 0, F.pow(F.lit(2), F.length(F.bin(rest)) - 1)).otherwise(0).cast("int")


def _share_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many letters each row of a sorted partition shares with the one before or after it; at the ends of the partition, all of them."""
    held = None
    for batch in batches:
        batch = pa.concat_batches([held, batch]) if held else batch
        texts = batch.column("spelled").to_pylist()
        first = batch.column("shared")[0].as_py()  # what the row held back shares with the one before it
        shared = [first if first is not None else len(texts[0]), *(len(commonprefix(pair)) for pair in zip(texts, texts[1:]))]
        most = [max(pair) for pair in zip(shared, shared[1:])]
        column = batch.schema.get_field_index("shared")
        yield batch.slice(0, len(most)).set_column(column, "shared", pa.array(most, pa.int32()))
        held = batch.slice(len(texts) - 1).set_column(column, "shared", pa.array(shared[-1:], pa.int32()))
    if held:
        yield held.set_column(column, "shared", pa.array([len(texts[-1])], pa.int32()))


def _spelled(words: DataFrame) -> DataFrame:
    """Every word from both ends; ``id`` names it and its last trie node.  A mark in front keeps the two tries apart."""
    ends = F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))
    rows = words.select("word", "n", F.explode(ends).alias("spelled")).select("*", F.xxhash64("spelled").alias("id"), F.lit(None).cast("int").alias("shared"))
    return rows.repartitionByRange("spelled").sortWithinPartitions("spelled").mapInArrow(_share_starts, rows.schema)


class _Places:
    """All places of all spelled words where an edit may be, ``at`` letters behind the mark.

    The later half of a word's letters is edited from the front, the rest from the back.
    Without ``edits`` the places behind the last one are there too.
    """

    def __init__(self, spelled: DataFrame, edits: bool = True):
        size = F.length("spelled")
        half = F.floor((size - 1) / 2).cast("int")
        self.from_front = F.startswith("spelled", F.lit(">"))
        first = F.when(self.from_front, half).otherwise(size - 1 - half)
        last = F.least(size - 2, F.col("shared") - 1) if edits else size - 2
        self.rows = spelled.filter(first <= last).select("id", "spelled", size.alias("size"), F.explode(F.sequence(first, last)).alias("at"))
        self.node = self.node_after(F.lit(0))
        #: Letters behind the one at the place.
        self.rest = F.col("size") - F.col("at") - 2

    def up_to(self, left: int) -> _Places:
        """Only the places with so many letters left, or fewer."""
        places = copy(self)
        places.rows = self.rows.filter(self.rest < left)
        return places

    def node_after(self, letters: Column) -> Column:
        """The trie node that the word itself reaches so many letters behind the place."""
        return F.xxhash64(F.substring("spelled", F.lit(1), F.col("at") + 1 + letters))

    def letters(self, skip: int, count: Column) -> Column:
        return F.substring("spelled", F.col("at") + 2 + skip, count)


def _edges(places: _Places) -> DataFrame:
    """``edge``, which names a node, the letters left and those that the edge takes, and the node ``next``."""
    left = places.rest + 1
    edge = F.xxhash64(places.node, left, places.letters(0, _span(left)))
    return places.rows.select(edge.alias("edge"), places.node_after(_span(left)).alias("next")).groupBy("edge").agg(F.first("next").alias("next"))


def _replaced(places: _Places) -> DataFrame:
    """States that took one letter of the word for another one of the trie, and the edge behind it.

    Of two words only one finds the other, that with the smaller node.
    """
    rest, span = places.rest, _span(places.rest)
    edge = F.xxhash64(places.node, rest, places.letters(1, span))
    steps = places.rows.select("id", edge.alias("edge"), places.node_after(1 + span).alias("own"), (rest - span).alias("rest"))
    choices = steps.groupBy("edge").agg(F.collect_set("own").alias("nodes")).filter(F.size("nodes") > 1)  # one node per letter at most
    return steps.join(choices, "edge").select("id", "own", F.explode("nodes").alias("node"), "rest").filter("node > own").select("id", "node", "rest")


def _deleted(places: _Places, edges: DataFrame) -> DataFrame:
    """States that left out one letter of the word, the last in a run of equal ones, and took the edge behind it."""
    rest, span = places.rest, _span(places.rest)
    one = F.lit(1)
    behind = F.when(places.from_front, places.letters(1, one)).when(F.col("at") > 0, places.letters(-1, one)).otherwise("")
    states = places.rows.filter(places.letters(0, one) != behind)
    edge = F.xxhash64(places.node, rest, places.letters(1, span))
    walked = states.filter(rest > 0).select("id", edge.alias("edge"), (rest - span).alias("rest")).join(edges, "edge")
    return walked.select("id", F.col("next").alias("node"), "rest").unionAll(states.filter(rest == 0).select("id", places.node.alias("node"), rest.alias("rest")))


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near``, ``near_n`` for all of ``words`` (``word``, ``n``) that are one edit apart, in both orders."""
    spelled = _stored(_spelled(words))
    places, behind = _Places(spelled), _Places(spelled, edits=False)
    states = _stored(_replaced(places).unionAll(_deleted(places, _edges(places))))
    arrived = [states.filter("rest = 0")]
    while longest := (states := states.filter("rest > 0")).agg(F.max("rest")).first()[0]:
        edges = _edges(behind.up_to(longest))
        label = F.substring("spelled", F.length("spelled") - F.col("rest") + 1, _span(F.col("rest")))
        steps = states.join(spelled.select("id", "spelled"), "id").select("id", F.xxhash64("node", "rest", label).alias("edge"), (F.col("rest") - _span(F.col("rest"))).alias("rest"))
        states = _stored(steps.join(edges, "edge").select("id", F.col("next").alias("node"), "rest"))
        arrived.append(states.filter("rest = 0"))
    pairs = reduce(DataFrame.unionAll, arrived).select("id", "node")
    other = spelled.select(F.col("id").alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Nodes are told apart by 64 bits of a hash, so each pair is looked at once more.
    pairs = pairs.join(other, "node").join(spelled.select("id", "word", "n"), "id").filter(F.levenshtein("word", "near", 1) == 1)
    found, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(found, back)).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each of ``words`` (``word``, its number of uses ``n``) with the more common spelling it may stand for.

    ``n_near`` counts the words one edit away.  ``form`` is the most used of them, the first in
    code-point order if several are, provided it has at least ``ratio`` (over 1) times the uses of the
    word, and ``form_n`` its uses; else both are null.  ``root`` is where the forms lead in the end.

    Uses of repeated words are added up.  Null words are left out, null uses count as none; other columns are dropped.
    """
    words = _stored(words.filter("word IS NOT NULL").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = (-F.col("best.n") >= ratio * F.col("n")) & (-F.col("best.n") > F.col("n"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")
    )
    found = _stored(found)
    # Uses grow with every step, so forms never lead in a circle.  Each round doubles the steps taken.
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = _stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if not stepped.filter("moved").limit(1).count():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
