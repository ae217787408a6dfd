"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

A fingerprint has one bit per bit of the shingles' 64-bit hashes, set if more than
half of them set it.  Two documents are linked if their fingerprints differ in at
most ``max_distance`` bits, and groups are what links connect.

Equal fingerprints are one node.  Distinct ones are dealt into tiles of bounded size
by their number of set bits; as that number differs by at most the distance between
two linked fingerprints, most pairs of tiles need no look.  The others are compared
pair by pair with exclusive-or and bit counts.  A pair of tiles returns a spanning
forest of its links, never all pairs of a group.

Null and empty texts have fingerprint zero and are linked like any other.  Of rows
that share a ``doc_id``, each gets its own fingerprint.  A null ``doc_id`` names no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordersight.llm.components import connected_components
from ordersight.llm.text_bytes import utf8
from ordersight.operators.stage import materialize, number_rows

#: Fingerprints in a tile, on average at most.
TILE = 8192
_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:shingles].tolist(), ends[len(words) - shingles :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[s:e], _SEED) for s, e in spans], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, shingles, 8192):
        set_bits += np.unpackbits(hashes[at : at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > shingles).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The 64-bit fingerprint of each whole text, as a signed ``bigint``.

    Shingles are runs of ``shingle_words`` words between white space, A-Z in lower
    case, repeats included; a shorter text is one shingle.
    """

    @F.arrow_udf("bigint")
    def fingerprints(column: pa.Array) -> pa.Array:
        data, offsets = utf8(column)
        found = [_fingerprint(data[s:e].tobytes(), shingle_words) for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def forest(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``max_distance`` between the two tiles connect, one per node at most."""
    both = np.concatenate((left, right))
    group = np.arange(len(both))
    strip = max(1, (1 << 18) // max(1, len(right)))
    for at in range(0, len(left), strip):
        near = np.bitwise_count(left[at : at + strip, None] ^ right[None, :]) <= max_distance
        for i in np.flatnonzero(near.any(1)).tolist():
            joined = np.unique(np.append(group[np.flatnonzero(near[i]) + len(left)], group[at + i]))
            if len(joined) > 1:
                group[np.isin(group, joined[1:])] = joined[0]
    linked = np.flatnonzero(both != both[group])
    return both[linked], both[group[linked]]


def _link_tiles(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left_tile"), batch.column("right_tile"), strict=True):
                tiles = [np.asarray(t.values.to_numpy(zero_copy_only=False), np.int64).view(np.uint64) for t in (left, right)]
                a, b = forest(*tiles, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return link


def near_links(fingerprints: DataFrame, max_distance: int, tile: int = TILE) -> DataFrame:
    """``(a, b)``: links that connect all distinct values of ``fingerprint`` within ``max_distance`` bits."""
    bits = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    rows = {r.bits: -(-r.n // tile) for r in bits.groupBy("bits").agg(F.count("*").alias("n")).collect()}
    chunks = F.element_at(F.create_map(*[F.lit(x) for pair in (rows or {0: 1}).items() for x in pair]), F.col("bits"))
    number = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    tiles = materialize(bits.groupBy("bits", number.alias("chunk")).agg(F.collect_list("fingerprint").alias("tile")))

    names = tiles.select("bits", "chunk")
    partner = F.explode(F.sequence("bits", F.col("bits") + max_distance)).alias("right_bits")
    right = names.select(F.col("bits").alias("right_bits"), F.col("chunk").alias("right_chunk"))
    pairs = names.select("*", partner).join(right, "right_bits").filter("right_bits > bits or right_chunk >= chunk")
    left_tiles = tiles.withColumnRenamed("tile", "left_tile")
    right_tiles = tiles.select(F.col("bits").alias("right_bits"), F.col("chunk").alias("right_chunk"), F.col("tile").alias("right_tile"))
    work = pairs.join(left_tiles, ["bits", "chunk"]).join(right_tiles, ["right_bits", "right_chunk"])
    spread = work.sparkSession.sparkContext.defaultParallelism * 4
    spread = work.repartition(spread, "bits", "chunk", "right_bits", "right_chunk").select("left_tile", "right_tile")
    return spread.mapInArrow(_link_tiles(max_distance), "a bigint, b bigint")


def _first_of_groups(marked: DataFrame, order: Column | str, max_distance: int) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``order`` that links reach from each fingerprint."""
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min(order).alias("first_id")))
    roots = connected_components(near_links(nodes, max_distance))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links reach from the document, itself included.
    """
    marked = materialize(documents.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    groups = _first_of_groups(marked, "doc_id", max_distance)
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest ``doc_id``.

    One row of every group stays, also where different texts share a ``doc_id`` or have none.
    A document without a ``doc_id`` stays only if its group has none with one.
    """
    rows = number_rows(documents, "__row")
    marked = materialize(rows.select("__row", "doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    kept = _first_of_groups(marked, order, max_distance).select("component_id.__row").distinct()
    return rows.join(kept, "__row", "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])
