"""The trie of the first turns that conversations share, and what sharing them would save.

Conversations are range-partitioned and sorted by the digests of their turns, so those with a
common start are neighbours.  Each partition takes the edges between neighbours by descending
length of their common start and joins the two components with union-find.  A join of two
components makes a branching node, and the nodes between it and the branching node below, which
have the same members, are written out on the way.

A node that holds a partition's first or last row may go on in the next partition, so it is
written as a part.  Such nodes are the starts of two conversations per partition.  Spark adds up
the parts of each, then passes their sums up the tree by links that double in length.
Conversations that are equal, or share a start with a third of all others, are spread over many
partitions this way.

A task holds 40 bytes per turn of its conversations and no text; a single conversation's digests are never divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize

#: Hexadecimal digits of a turn's digest.
_DIGEST = 32

_COLUMNS = {
    "conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint", "n_convs": "bigint", "n_children": "bigint",
    "n_leaves": "bigint", "saved_tokens": "bigint", "turn_bytes": "bigint", "ends": "string", "part_of": "string", "parent_part": "string",
}
_ARROW = pa.schema([(c, pa.string() if t == "string" else pa.int64()) for c, t in _COLUMNS.items()])


@dataclass
class PrefixTrie:
    """``nodes`` has one row per distinct start.  ``ends`` has the ``conv_id`` of every conversation with the value of ``nodes.ends`` where it ends."""

    nodes: DataFrame
    ends: DataFrame


@dataclass
class _Open:
    """A component's top node, which may still gain members and children."""

    depth: int
    first: int
    last: int
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    children: list[int] = field(default_factory=list)


class _Forest:
    """The nodes of one sorted partition."""

    def __init__(self, conv_ids: list[int], paths: list[str], sizes: list[list[int]]):
        self.paths, self.sizes, self.last = paths, sizes, len(paths) - 1
        self.columns: dict[str, list] = {c: [] for c in _COLUMNS}
        digests = {0: self._starts(0), self.last: self._starts(self.last)}
        self.starts = lambda row: digests[row]
        self.parent = list(range(len(paths)))
        self.top = [_Open(len(p) // _DIGEST, i, i, c) for i, (p, c) in enumerate(zip(paths, conv_ids))]
        for i, top in enumerate(self.top):
            same = i > 0 and paths[i] == paths[i - 1]
            top.ends = self.top[i - 1].ends if same else hashlib.md5(paths[i].encode()).hexdigest()

    def _starts(self, row: int) -> list[str]:
        """The name of every start of a conversation, from the empty one on."""
        digest, path = hashlib.md5(), self.paths[row]
        names = [digest.hexdigest()]
        for at in range(0, len(path), _DIGEST):
            digest.update(path[at : at + _DIGEST].encode())
            names.append(digest.hexdigest())
        return names

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _part(self, top: _Open) -> list[str] | None:
        """Names of the starts of a component that may go on in another partition."""
        return self.starts(0) if top.first == 0 else self.starts(self.last) if top.last == self.last else None

    def _close(self, top: _Open, depth: int) -> None:
        """Write the nodes of a component above ``depth``, and leave its open top there."""
        names = self._part(top)
        while top.depth > depth:
            size = self.sizes[top.first][top.depth - 1] if top.depth else 0
            if names is None:
                top.n_leaves = max(top.n_leaves, 1)
                top.saved += (top.n_convs - 1) * size
            row = len(self.columns["conv_id"])
            for child in top.children:
                self.columns["parent_conv_id"][child] = None if names else top.conv_id
                self.columns["parent_part"][child] = names and names[top.depth]
            values = (
                top.conv_id, top.depth, None, top.n_convs, top.n_children, top.n_leaves, top.saved, size, top.ends,
                names and names[top.depth], names and top.depth and names[top.depth - 1] or None,
            )
            for column, value in zip(self.columns.values(), values):
                column.append(value)
            top.depth, top.ends = top.depth - 1, None
            if names is None:
                top.n_children, top.children = 1, [row]
            else:  # a part's sums go up when its other parts are known
                top.n_children, top.n_leaves, top.saved, top.children = 0, 0, 0, []

    def grow(self) -> None:
        shared = np.array([len(commonprefix(pair)) // _DIGEST for pair in zip(self.paths, self.paths[1:])], np.int64)
        for i in np.argsort(-shared, kind="stable").tolist():
            a, b = self._find(i), self._find(i + 1)
            left, right = self.top[a], self.top[b]
            for top in (left, right):
                self._close(top, int(shared[i]))
            left.last = right.last
            left.conv_id = min(left.conv_id, right.conv_id)
            left.ends = left.ends or right.ends
            for total in ("n_convs", "n_children", "n_leaves", "saved"):
                setattr(left, total, getattr(left, total) + getattr(right, total))
            few, many = sorted((left.children, right.children), key=len)
            many.extend(few)
            left.children = many
            self.parent[b] = a
        self._close(self.top[self._find(0)], -1)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table and len(table):
        forest = _Forest(*(table[c].to_pylist() for c in ("conv_id", "path", "sizes")))
        forest.grow()
        nodes = pa.table(forest.columns, schema=_ARROW)
        yield from nodes.to_batches(1 << 16)


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Nodes that span partitions, whole."""
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "turn_bytes", "ends", "parent_part")]
    nodes = parts.groupBy("part_of").agg(F.min("conv_id").alias("conv_id"), *same, *total)
    among = nodes.groupBy(F.col("parent_part").alias("part_of")).agg(F.count("*").alias("more"))
    nodes = nodes.join(among, "part_of", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = materialize(nodes.drop("more"))

    # What each node has by itself, then what it and its descendants have, twice as far down each time.
    saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("turn_bytes")
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))
    sums = materialize(nodes.select("part_of", F.col("parent_part").alias("up"), leaves.alias("n_leaves"), saved.alias("saved_tokens")))
    while sums.filter("up IS NOT NULL").limit(1).count():
        below = sums.filter("up IS NOT NULL").groupBy(F.col("up").alias("part_of")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        above = sums.filter("up IS NOT NULL").select(F.col("part_of").alias("up"), F.col("up").alias("next"))
        added = (F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("n_leaves", "l"), ("saved_tokens", "s")))
        sums = materialize(sums.join(below, "part_of", "left").join(above, "up", "left").select("part_of", F.col("next").alias("up"), *[a.alias(c) for a, c in zip(added, ("n_leaves", "saved_tokens"))]))
    return nodes.drop("n_leaves", "saved_tokens").join(sums.drop("up"), "part_of")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``nodes`` has for each distinct sequence of first turns: ``conv_id``, the smallest id of the
    conversations that start with it; ``depth``, its number of turns; ``parent_conv_id``, null
    for the root; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes in its subtree,
    itself included; and ``saved_tokens``, the UTF-8 bytes of text in its subtree that repeat
    what another conversation has there.

    Turns are ordered by ``turn``, null first, and those with the same number by role and text in a
    fixed order.  A null role or text counts as empty.  ``conversations`` may name further ids, which
    have no turns.  Rows without ``conv_id`` are in no conversation.  Without any conversation there is no node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).alias("t")))
    rows = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    rows = materialize(rows.select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.size").alias("sizes")))
    schema = ", ".join(f"{c} {t}" for c, t in _COLUMNS.items())
    found = materialize(rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_forest, schema))

    merged = materialize(_merge_parts(found.filter("part_of IS NOT NULL")))
    parents = merged.select(F.col("part_of").alias("parent_part"), F.col("conv_id").alias("__parent"))
    result = ["conv_id", "depth", F.coalesce("parent_conv_id", "__parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    whole = found.filter("part_of IS NULL").drop("part_of").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).drop("part_of"))
    return PrefixTrie(whole.join(parents, "parent_part", "left").select(*result), rows.select("conv_id", F.md5("path").alias("ends")))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal ``ends``."""
    last, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"ends": [last], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for ends, conv_id in zip(batch.column("ends").to_pylist(), batch.column("conv_id").to_pylist()):
            if ends != last:
                if digest:
                    yield row()
                last, digest = ends, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if digest:
        yield row()


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes with ``ends_sha256`` in place of ``ends``: the hash of the ascending, comma-joined ids of the conversations that end there.

    The ids of one node are streamed through one task in sorted order, since the hash can't be
    divided; none are held in memory.
    """
    hashed = trie.ends.repartition("ends").sortWithinPartitions("ends", "conv_id").mapInArrow(_hash_runs, "ends string, ends_sha256 string")
    nodes = trie.nodes.join(hashed, "ends", "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("ends")
