"""Score texts with a smoothed n-gram model held as a weighted backoff automaton.

States are contexts of up to two words that the training texts have.  A state has an arc for every
word that followed it there, however rarely, and a failure arc to the state of the next shorter
context.  With c for training counts, the arc from context h to word w has the probability
(c(hw) + PRIOR * p) / (c(h) + PRIOR), where p is what the shorter context gives w; the failure arc
has PRIOR / (c(h) + PRIOR).  So all words together have probability one in any state.  A text is
read from left to right: a word without an arc takes the failure arc first, and the state is
then the longest known context that ends with the word.

The automaton grows with the corpus, so no task holds it.  N-grams are dealt into shards by
hash.  Texts are scored in blocks: a block asks each shard for the counts of its distinct
n-grams, gets them back in the order asked, and builds the part of the automaton that its texts
visit.  As a block asks for an n-gram once, common ones burden no shard.

Words are lower-cased (A-Z) and end at white space; each text closes with one end
token.  Null and empty texts have the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from ordersight.llm.tallies import Tally
from ordersight.llm.text_bytes import LOWER, VISIBLE_BYTES, blocks, find_words, mix
from ordersight.operators.stage import materialize

#: Weight of the shorter context, in occurrences.
PRIOR = 4.0
#: Bytes of text that ask for their n-grams together.
ASKING_BYTES = 1 << 23
#: Leading bits of an n-gram's hash that tell it from others; some four bytes each once sorted.
KEY_BITS = 50
#: Blocks of texts are stored once and moved once, so they are packed tighter than messages, whose hashes hardly shrink.
TEXT_LEVEL = 6
#: Training tokens per shard.
SHARD_TOKENS = 1 << 20

_END = mix(np.array([1], np.uint64))[0]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, ends included, and where each text's tokens begin."""
    words = find_words(LOWER[data], offsets, VISIBLE_BYTES)
    last = np.cumsum(words.per_text)
    return np.insert(words.hash, last, _END), np.concatenate(([0], last + np.arange(1, len(last) + 1)))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            tally.add(_tokens(data, offsets)[0])
            if tally.full:
                yield from tally.batches()
    yield from tally.batches()


@dataclass
class Ngrams:
    """N-grams of a block, by length: which distinct one ends at each token, and where one of each ends.

    ``keys`` has the hashes of all distinct ones in ascending order, and ``order`` their places
    when those of one word come first, then those of two and of three.  Where a text has no
    two or three words yet, its n-gram is one of filling, which no text contains.
    """

    begin: np.ndarray
    ids: list[np.ndarray]
    ends: list[np.ndarray]
    keys: np.ndarray
    order: np.ndarray

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Values in the order of ``keys``, by length of the n-gram."""
        mixed = np.empty_like(values)
        mixed[self.order] = values
        return np.split(mixed, np.cumsum([len(e) for e in self.ends])[:-1])


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Ngrams:
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    parts = [_tokens(d, o) for _, d, o in blocks(texts)]
    hashes = tokens = np.concatenate([t for t, _ in parts])
    begin = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))))
    del parts
    ids, ends, keys = [], [], []
    for words in (1, 2, 3):  # one length at a time, to bound memory
        if words > 1:
            longer = np.zeros_like(tokens)
            longer[1:] = mix(mix(hashes[:-1] + np.uint64(words)) + tokens[1:])
            longer[begin[:-1]] = 0
            if words == 3:
                longer[np.minimum(begin[:-1] + 1, begin[1:] - 1)] = 0
            hashes = longer
        distinct, end, which = np.unique(hashes >> np.uint64(64 - KEY_BITS), return_index=True, return_inverse=True)
        keys.append(distinct)
        ends.append(end.astype(np.int32))
        ids.append(which.astype(np.int32))
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    return Ngrams(begin, ids, ends, keys[order], order)


def _pack(values: np.ndarray) -> bytes:
    """The numbers' bytes, lowest of all first, which leaves long runs of zeros, behind their total size and compressed."""
    runs = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(runs).to_bytes(8, "little") + pa.compress(runs, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    runs = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(runs, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


_MESSAGE = "shard int, block bigint, keys binary, counts binary"


def _messages(block: int | None, keys: np.ndarray, counts: np.ndarray | None, shards: int) -> pa.RecordBatch:
    """Sorted keys, one row per shard that has any."""
    ends = np.searchsorted((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
    used = np.flatnonzero(np.diff(ends)).tolist()
    part = lambda values, s: values[ends[s] : ends[s + 1]]
    packed = [_pack(np.diff(part(keys, s), prepend=np.uint64(0))) for s in used]
    n = [None if counts is None else _pack(part(counts, s).astype(np.uint32)) for s in used]
    columns = [pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()), pa.array(packed, pa.binary()), pa.array(n, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "block", "keys", "counts"])


def _uses(found: Ngrams, learned: np.ndarray) -> np.ndarray:
    """How often each of ``found.keys`` ends at a token to be learned."""
    return np.concatenate([np.bincount(which[learned], minlength=len(end)) for which, end in zip(found.ids, found.ends)])[found.order]


def _tell(shards: int):
    """The n-gram counts of training texts."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0), ASKING_BYTES):
                found = _ngrams(data, offsets)
                yield _messages(None, found.keys, _uses(found, np.ones(len(found.ids[0]), bool)), shards)

    return tell


def _read(texts: pa.Array, sizes: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate(([0], np.cumsum(np.frombuffer(sizes[i].as_py(), np.int64))))
    data = pa.decompress(texts[i].as_py(), int(offsets[-1]), "zstd") if offsets[-1] else b""
    return np.frombuffer(data, np.uint8), offsets


def _ask(shards: int):
    """The distinct n-grams of each block, with their counts in those of its texts that are learned from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                found = _ngrams(*_read(batch.column("texts"), batch.column("sizes"), i))
                learned = np.repeat(np.frombuffer(batch.column("learned")[i].as_py(), bool), np.diff(found.begin))
                yield _messages(block, found.keys, _uses(found, learned) if learned.any() else None, shards)

    return ask


def _answer(messages: pa.Table) -> pa.Table:
    """For each block that asks a shard, the counts of its n-grams in the order asked."""
    told, asked = (messages.filter(pc.is_valid(messages[c])) for c in ("counts", "block"))
    read = lambda packed: np.cumsum(_unpack(packed.as_py(), np.uint64), dtype=np.uint64)
    keys = np.concatenate([np.zeros(0, np.uint64), *map(read, told["keys"])])
    counts = np.concatenate([np.zeros(0, np.uint32), *(_unpack(c.as_py(), np.uint32) for c in told["counts"])])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate(([0], np.cumsum(counts[order], dtype=np.int64)))
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    keys, counts = keys[first], np.diff(counts[np.append(first, len(order))])
    answers = []
    for packed in asked["keys"]:
        wanted = read(packed)
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        answers.append(_pack(np.where(keys[at] == wanted, counts[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)))
    return pa.table({"block": asked["block"], "shard": asked["shard"], "counts": pa.array(answers, pa.binary())})


@dataclass
class NgramModel:
    """``ngrams`` tells every training n-gram's count to its shard; ``divisor`` is N + V + 1."""

    ngrams: DataFrame
    shards: int
    tokens: int
    divisor: int


def train(texts: DataFrame) -> NgramModel:
    """Learn from the column ``text``."""
    texts = texts.select("text")
    counts = texts.mapInArrow(_count_tokens, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    shards = 1 + total.n // SHARD_TOKENS
    return NgramModel(texts.mapInArrow(_tell(shards), _MESSAGE), shards, total.n, total.n + total.v + 1)


MEASURES = ("n_tokens", "n_known", "base_score", "score")


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts, with the other columns as a list."""
    for batch in batches:
        for row, data, offsets in blocks(batch.column("text"), ASKING_BYTES):
            rows = batch.column("others").slice(row, len(offsets) - 1)
            others = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            texts = pa.Codec("zstd", compression_level=TEXT_LEVEL).compress(np.ascontiguousarray(data), asbytes=True)
            learned = batch.column("learned").slice(row, len(rows)).to_numpy(zero_copy_only=False).astype(np.uint8)
            packed = [pa.array([x], pa.binary()) for x in (texts, np.diff(offsets).tobytes(), learned.tobytes())]
            yield pa.RecordBatch.from_arrays([others, *packed], ["others", "texts", "sizes", "learned"])


@dataclass
class Automaton:
    """The states that a block's texts visit.

    Lists go by length of the context, from none to two words.  ``arcs`` has a weight for each
    distinct n-gram, the context's arc to its last word; ``known`` says which of them training texts have.  ``falls`` has the weight of
    the failure arc for each context of one or two words.  Weights are log10 probabilities.
    """

    arcs: list[np.ndarray]
    known: list[np.ndarray]
    falls: list[np.ndarray]

    @classmethod
    def build(cls, found: Ngrams, counts: list[np.ndarray], divisor: int) -> Automaton:
        p = [(counts[0] + 1) / divisor]
        for context in (0, 1):
            end = found.ends[context + 1]
            before = counts[context][found.ids[context][end - 1]]
            p.append((counts[context + 1] + PRIOR * p[context][found.ids[context][end]]) / (before + PRIOR))
        return cls([np.log10(x) for x in p], [c > 0 for c in counts], [np.log10(PRIOR / (c + PRIOR)) for c in counts[:2]])

    def read(self, found: Ngrams) -> np.ndarray:
        """The weight of each token, read in the state that the one before it left.

        That state follows from the last two words, so all steps can be taken at once.
        """
        one, two, three = found.ids
        place = np.arange(len(one)) - np.repeat(found.begin[:-1], np.diff(found.begin))
        # Words in the state after each token, then before it.
        after = np.where((place > 0) & self.known[1][two], 2, self.known[0][one].astype(np.int8)).astype(np.int8)
        state = np.concatenate((after[:0], [0], after[:-1])).astype(np.int8)
        state[found.begin[:-1]] = 0

        weight = np.zeros(len(one))
        for words, ids in ((2, three), (1, two)):
            there = np.flatnonzero(state == words)
            arc = self.known[words][ids[there]]
            weight[there[arc]] += self.arcs[words][ids[there[arc]]]
            state[there[arc]] = -1  # the word is read
            missed = there[~arc]
            weight[missed] += self.falls[words - 1][found.ids[words - 1][missed - 1]]
            state[missed] = words - 1
        left = np.flatnonzero(state == 0)
        weight[left] += self.arcs[0][one[left]]
        return weight


def _walk(divisor: int):
    def walk(asking: pa.Table, answers: pa.Table) -> pa.Table:
        asking = asking.combine_chunks()
        found = _ngrams(*_read(asking["texts"].chunk(0), asking["sizes"].chunk(0), 0))
        counts = found.split(np.concatenate([_unpack(c.as_py(), np.int64) for c in answers.sort_by("shard")["counts"]]))
        automaton = Automaton.build(found, counts, divisor)
        per_text = lambda values: np.add.reduceat(values, found.begin[:-1])
        words = found.ids[0]
        measures = [np.diff(found.begin), per_text(automaton.known[0][words].astype(np.int64)), per_text(automaton.arcs[0][words]), per_text(automaton.read(found))]
        return pa.table([asking["others"].chunk(0).flatten(), *map(pa.array, measures)], ["others", *MEASURES])

    return walk


def score(documents: DataFrame, model: NgramModel, learned: Column | None = None) -> DataFrame:
    """``documents`` without ``text`` and with the ``MEASURES`` of each whole text, which replace columns of these names.

    ``n_tokens``; ``n_known``, tokens that the training texts have; ``base_score``, the
    sum of log10((c+1)/(N+V+1)) with each token's training count c; and ``score``, the
    model's log10 probability of the text.

    If the training texts are among ``documents``, ``learned`` can say which they are.  Then
    they tell their n-grams as they ask for them, which saves half of the data moved.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in {"text", *MEASURES}])
    known = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    rows = documents.select(others.alias("others"), "text", known.alias("learned"))
    kind = rows.schema["others"].dataType
    gathered = rows.mapInArrow(_gather, StructType([StructField("others", ArrayType(kind)), *[StructField(c, BinaryType()) for c in ("texts", "sizes", "learned")]]))
    asking = materialize(gathered.withColumn("block", F.monotonically_increasing_id()))
    asked = asking.select("block", "texts", "sizes", "learned").mapInArrow(_ask(model.shards), _MESSAGE)
    messages = model.ngrams.unionAll(asked) if learned is None else asked
    answers = messages.groupBy("shard").applyInArrow(_answer, "block bigint, shard int, counts binary")
    measures = [StructField(m, LongType() if m.startswith("n_") else DoubleType()) for m in MEASURES]
    scored = asking.drop("learned").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_walk(model.divisor), StructType([StructField("others", kind), *measures]))
    return scored.select("others.*", *MEASURES)
