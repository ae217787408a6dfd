"""Find benchmark items inside documents by an exact, prefix-filtered set join.

Each item is cut into windows of ``window`` consecutive words (a shorter item is one
window).  A window can only occur where all its shingles (runs of a few words) do.  So a
window with a shingle that no document has is dropped, and of the others one shingle, the
rarest in the documents, is enough to find every candidate.  A bitmap of
fixed size tells tasks which shingles are worth sending; those that pass are joined with
the windows' rarest ones.  A candidate must leave room for the window before and after it
in the document, and its words must then equal the window's, one by one.

Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case.  Null and
empty texts have no words; items without words match nothing; invalid bytes count as U+FFFD.  Repeated items all count;
rows that share a ``doc_id`` are told apart and each gets a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tallies import Tally
from ordersight.llm.text_bytes import LOWER, Words, blocks, find_words, mix
from ordersight.operators.stage import broadcast_if_small, materialize, number_rows

SHINGLE = 3
#: Slots of the bitmap that lets shingles pass; 1 MB whatever the benchmark's size.
BITMAP_BITS = 23


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words within one text begins, and its hash."""
    if len(words.start) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = len(words.start) - length + 1
    h = words.hash[:runs] + np.uint64(length)
    for i in range(1, length):
        h = mix(h) + words.hash[i : i + runs]
    first = np.flatnonzero(words.text[:runs] == words.text[length - 1 :])
    return first, mix(h[first])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Which slots the column ``key`` sets."""
    slots = keys.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).cast("int").alias("slot")).distinct().toArrow()
    passes = np.zeros(1 << BITMAP_BITS, bool)
    passes[slots["slot"].to_numpy()] = True
    return np.packbits(passes)


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def _cut(window: int):
    """One row per shingle of each window: the window's words, the shingle and its place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                data = LOWER[data]
                words, raw = find_words(data, offsets), data.tobytes()
                spans = [raw[s:e].decode() for s, e in zip(words.start.tolist(), words.end.tolist(), strict=True)]
                begin = np.concatenate(([0], np.cumsum(words.per_text))).tolist()
                hashes = {n: dict(zip(*(x.tolist() for x in _shingles(words, n)), strict=True)) for n in range(1, SHINGLE + 1)}
                out = []
                for text, (first, last) in enumerate(zip(begin[:-1], begin[1:], strict=True)):
                    size = min(window, last - first)
                    shingle = min(SHINGLE, size)
                    item = batch.column("item_id")[row + text].as_py()
                    for at in range(first, last - size + 1) if size else ():
                        out += [(item, " ".join(spans[at : at + size]), size, i, hashes[shingle][at + i]) for i in range(size - shingle + 1)]
                item, text, size, place, key = zip(*out, strict=True) if out else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, batch.column("item_id").type), pa.array(text, pa.string()), pa.array(size, pa.int32()), pa.array(place, pa.int32()), pa.array(np.array(key, np.uint64).view(np.int64))],
                    ["item_id", "window", "size", "place", "key"],
                )

    return cut


def _count(bitmap: np.ndarray, lengths: list[int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                words = find_words(LOWER[data], offsets)
                for n in lengths:
                    hashes = _shingles(words, n)[1]
                    tally.add(hashes[_passes(bitmap, hashes)])
                if tally.full:
                    yield from tally.batches()
        yield from tally.batches()

    return count


_CANDIDATES = "n_words bigint, found array<struct<key: bigint, at: int, first: int, around: string>>"


def _find(bitmap: np.ndarray, lengths: list[int], window: int):
    """Per text its number of words and every shingle that passes, with the words that a window around it can have."""

    def find(column: pa.Array) -> pa.Array:
        n_words, sizes, rows = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], []
        for _, data, offsets in blocks(column):
            data = LOWER[data]
            words = find_words(data, offsets)
            begin = np.concatenate(([0], np.cumsum(words.per_text)))
            n_words.append(words.per_text)
            places, keys = zip(*(_shingles(words, n) for n in lengths), strict=True) if lengths else ((np.zeros(0, np.int64),), (np.zeros(0, np.uint64),))
            place, key = np.concatenate(places), np.concatenate(keys)
            hit = np.flatnonzero(_passes(bitmap, key))
            hit = hit[np.argsort(place[hit], kind="stable")]
            place, key = place[hit], key[hit]
            text = words.text[place]
            sizes.append(np.bincount(text, minlength=len(offsets) - 1))
            low = np.maximum(place - window + 1, begin[text])
            high = np.minimum(place + window, begin[text + 1])
            for p, k, t, a, b in zip(place.tolist(), key.view(np.int64).tolist(), begin[text].tolist(), low.tolist(), high.tolist(), strict=True):
                around = b" ".join(data[s:e].tobytes() for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist(), strict=True))
                rows.append({"key": k, "at": p - t, "first": a - t, "around": around.decode()})
        kind = pa.struct([("key", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("around", pa.string())])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(rows, kind))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), lists], ["n_words", "found"])

    return find


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document the benchmark items of which it holds a whole window.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window)
    and ``item_ids`` (the items, sorted as strings; empty if none).
    """
    documents = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    shingles = materialize(benchmark.select("item_id", F.make_valid_utf8("text").alias("text")).mapInArrow(_cut(window), f"item_id {dict(benchmark.dtypes)['item_id']}, window string, size int, place int, key bigint"))
    lengths = [r.n for r in shingles.select(F.least("size", F.lit(SHINGLE)).alias("n")).distinct().collect()]
    used = documents.select("text").mapInArrow(_count(_bitmap(shingles), lengths), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    ranked = shingles.select("window", "size", "place", "key").distinct().join(used, "key")
    rarest = ranked.groupBy("window", "size").agg(F.min_by(F.struct("key", "place"), F.struct("n", "key", "place")).alias("r"), F.count("*").alias("used"))
    possible = F.col("used") == F.col("size") - F.least("size", F.lit(SHINGLE)) + 1
    rarest = materialize(rarest.filter(possible).select("window", "size", "r.*"))

    scanned = F.arrow_udf(_find(_bitmap(rarest), lengths, window), _CANDIDATES)("text")
    texts = materialize(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), scanned.alias("s")).select("doc_id", "row", "s.*"))
    start = F.col("at") - F.col("place")
    words = F.slice(F.split("around", " "), F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("size"))
    matches = materialize(
        texts.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*").join(rarest, "key")
        .filter((start >= F.col("first")) & (start + F.col("size") <= F.col("n_words")))
        .filter(F.array_join(words, " ") == F.col("window"))
        .select("row", start.alias("start"), (start + F.col("size")).alias("end"), "window").distinct()
    )

    covered = F.max("end").over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    hit = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0))))
    hits = matches.groupBy("row", "start").agg(F.max("end").alias("end")).select("row", hit.alias("hit")).groupBy("row").agg(F.sum("hit").alias("n_hit"))
    items = matches.select("row", "window").distinct().join(shingles.select("window", "item_id").distinct(), "window").select("row", F.col("item_id").cast("string").alias("item"))
    items = items.distinct().groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("item_ids"))
    return texts.join(hits, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no whole window of any benchmark item; each row is judged by its own text."""
    rows = number_rows(documents, "__row")
    found = contamination(rows.select(F.col("__row").alias("doc_id"), "text"), benchmark, window)
    found = materialize(found.filter("n_hit > 0").select(F.col("doc_id").alias("__row")))
    return rows.join(broadcast_if_small(found), "__row", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
