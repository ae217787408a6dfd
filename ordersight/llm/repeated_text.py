"""Remove passages that occur more than once anywhere in a corpus, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else,
in the same text or another.  Strings never cross texts.

Ranking every byte position would move the corpus many times over, so positions are
ranked in ranges.  Every string of ``length`` bytes is anchored at its rarest-looking short
substring; equal strings have equal anchors, and neighbouring strings share one.  The strings
anchored at one place form a range, known by two ranks: that of the part all of them share,
and that of the whole stretch they cover.  Spark groups the pairs of ranks:

* ranges whose shared part is unique hold no repeat and leave;
* ranges whose whole stretch occurs twice are repeated throughout;
* the others are cut into smaller ranges, whose shared part is longer, and ranked again,
  until the shared part is the string itself.

Of equal ranges only one goes on to the next round, so groups of thousands of copies cost
one row.  Texts move only to meet their ranges: a bitmap of fixed size tells which ones have
any, and these are compressed one by one.  Null counts as empty; texts shorter than ``length`` have nothing to remove.  Rows
equal in ``doc_id`` and text are copies of each other like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.text_bytes import RollingHash, blocks, utf8
from ordersight.operators.stage import materialize

#: Bytes of the substring that anchors a string.
ANCHOR = 32
#: Widths of the ranges that undecided ranges are cut into, round by round.
WIDTHS = (16, 1)
#: Longer texts are ranked in overlapping segments of so many bytes.
SEGMENT = 1 << 22
_PLACE_BITS = 24
#: Slots of the bitmap that tells which texts to move; 8 MB at most, whatever the size of the corpus.
BITMAP_BITS = 26
#: Slots in one row of the bitmap, as many as ``bitmap_construct_agg`` holds.
_ROW_BITS = 15

_RANGES = "text_key bigint, anchor bigint, low bigint, high bigint, core bigint, hull bigint"


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    columns = [c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in _RANGES.split(", ")])


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    if len(data) <= 2 * SEGMENT:
        yield data, offsets, 0
    else:  # a block is over the limit only if it is one long text
        for at in range(0, max(1, len(data) - length + 1), SEGMENT):
            part = data[at : at + SEGMENT + length - 1]
            yield part, np.array([0, len(part)]), at


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, low, high, core, hull) of each range of neighbouring strings with one anchor."""
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(starts)), starts)
    if not len(text):
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    low = np.arange(len(text)) + (offsets[:-1] - np.concatenate(([0], np.cumsum(starts)[:-1])))[text]
    hashes = RollingHash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    grams = hashes.of(places, places + ANCHOR)
    span = length - ANCHOR + 1
    # the least (hash, place) of every window: the least up to its end in one chunk, or from its start in the chunk before
    least = np.full(-(-len(grams) // span) * span + span, np.iinfo(np.uint64).max)
    least[: len(grams)] = grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places.astype(np.uint64)
    chunks = least.reshape(-1, span)
    forward = np.minimum.accumulate(chunks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(backward[low], forward[low + span - 1]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    anchor, text, low, high = anchor[first], text[first], low[first], low[last]
    return text, anchor, low, high, grams[anchor], hashes.of(low, high + length)


def _first_ranges(length: int):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for row, data, offsets in blocks(batch.column("text")):
                for part, bounds, at in _segments(data, offsets, length):
                    text, anchor, low, high, core, hull = _anchored(part, bounds, length)
                    begin = bounds[text] - at
                    yield _batch(keys[row + text], anchor - begin, low - begin, high - begin, core, hull)

    return ranges


def _marked(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` with the column ``marked``: true for each ``text_key`` that ``keys`` has, and for few others."""
    slot = F.shiftrightunsigned("text_key", 64 - BITMAP_BITS)
    part, place = F.shiftright(slot, _ROW_BITS).alias("part"), slot.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    bitmap = keys.select(part, place.alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return texts.withColumn("part", part).join(F.broadcast(bitmap), "part", "left").select(*texts.columns, marked.alias("marked"))


def _packed(text: Column | str) -> Column:
    """Each text's size and compressed bytes."""

    @F.arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        data, offsets = utf8(column)
        sizes = np.diff(offsets).tolist()
        return pa.array([n.to_bytes(8, "little") + pa.compress(data[at : at + n], "zstd", asbytes=True) for at, n in zip(offsets.tolist(), sizes, strict=False)], pa.binary())

    return pack(text)


def _unpacked(text: pa.Scalar) -> np.ndarray:
    packed = text.as_py()
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)


def _smaller_ranges(length: int, width: int):
    """Cut each range where its strings' distance to the anchor is a multiple of ``width``."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("ranges"), strict=True):
                anchor, low, high = (np.asarray(found.values.field(i)) for i in range(3))
                near, far = (anchor - high) // width, (anchor - low) // width
                each = np.repeat(np.arange(len(anchor)), far - near + 1)
                part = np.arange(len(each)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + near[each]
                anchor, low, high = anchor[each], low[each], high[each]
                latest, earliest = anchor - part * width, anchor - part * width - width + 1
                hashes = RollingHash(_unpacked(text))
                core = hashes.of(latest, earliest + length)
                low, high = np.maximum(low, earliest), np.minimum(high, latest)
                yield _batch(np.full(len(each), key), anchor, low, high, core, hashes.of(low, high + length))

    return ranges


def _ranked(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated ranges, one of each kind of range that shares its core with another kind)."""
    # written out, so that the join below reads plain shuffles, whose hot cores Spark can split
    cores = materialize(ranges.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core"))
    ranges = materialize(ranges.join(cores, "core", "left_semi"))
    kinds = materialize(ranges.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "anchor", "low", "high")).alias("one")))
    repeated = ranges.join(kinds.filter("n > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    undecided = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    return repeated.select("text_key", "low", "high"), kinds.join(undecided.select("core"), "core", "left_semi").select("one.*")


def repeated_spans(texts: DataFrame, length: int = 400) -> DataFrame:
    """``(text_key, low, high)``: strings of ``length`` bytes that start from ``low`` to ``high`` are all repeated.

    ``texts`` has ``text_key``, equal for equal rows only, and ``text``.
    """
    repeated, undecided = _ranked(materialize(texts.select("text_key", "text").mapInArrow(_first_ranges(length), _RANGES)))
    for width in WIDTHS:
        wanted = materialize(undecided.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("ranges")))
        some = _marked(texts, wanted).filter("marked").select("text_key", _packed("text").alias("text")).dropDuplicates(["text_key"])
        ranges = some.join(wanted, "text_key").select("text_key", "text", "ranges").mapInArrow(_smaller_ranges(length, width), _RANGES)
        more, undecided = _ranked(materialize(ranges))
        repeated = repeated.unionAll(more)
    return repeated


_CUT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
#: Bits of the last start in a span, which is kept as one number; no text is longer.
_HIGH_BITS = 31


def _cut(length: int):
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for packed, found in zip(text, spans, strict=True):
            own = _unpacked(packed)
            if not found.is_valid:
                rows.append((len(own), 0, 0, own.tobytes()))
                continue
            starts = np.asarray(found.values)
            edges = np.zeros(len(own) + 1, np.int64)
            np.add.at(edges, starts >> _HIGH_BITS, 1)
            np.add.at(edges, (starts & ((1 << _HIGH_BITS) - 1)) + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((len(own), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), own[~gone].tobytes()))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in kinds]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _CUT.split(", ")])

    return cut


def remove_repeated(documents: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document; ``kept`` holds the bytes that stay."""
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    span = F.shiftleft("low", _HIGH_BITS) + F.col("high")
    spans = materialize(repeated_spans(texts, length).groupBy("text_key").agg(F.collect_list(span).alias("spans")))
    marked = _marked(texts, spans)
    cut = F.arrow_udf(_cut(length), _CUT)("text", "spans")
    moved = marked.filter("marked").select("doc_id", "text_key", _packed("text").alias("text")).join(spans, "text_key", "left")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    none = F.lit(0).cast("bigint")
    untouched = marked.filter("not marked").select("doc_id", F.octet_length(whole).cast("bigint").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), whole.alias("kept"))
    return moved.select("doc_id", cut.alias("c")).select("doc_id", "c.*").unionAll(untouched)
