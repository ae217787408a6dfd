"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the first few bytes of words, hashed into slots.  Besides a
weight per term the model learns a small vector per term, whose inner products
weigh pairs of terms, so that two words can be toxic together that are harmless
alone.  It is fitted on a bounded sample of labelled documents
(``SAMPLE_PER_LABEL``); the terms worth learning are chosen by how differently
the two labels use them, counted by Spark over that sample.  Terms that both labels use alike by themselves are
learned too if they are in a pair that the labels use differently.

A null or empty text has no terms and gets the score of the intercept alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.text_bytes import LOWER, blocks, find_words
from ordersight.operators.stage import materialize

#: Labelled documents of each label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 5000
#: Terms that the model may weigh, at most.
MODEL_TERMS = 4096
#: The most used terms, whose pairs are compared.
PAIR_TERMS = 2048
#: Least standard score of a pair; higher than for a term, as there are millions of pairs.
PAIR_CONTRAST = 6.0
#: Terms that are learned for their pairs alone, at most; those with the strongest ones.
PAIR_PICKS = 128
#: Batches that a small training set is gone through for at least.
LEAST_BATCHES = 2000
SLOT_BITS = 24
PREFIXES = (4, 5, 6)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every distinct term of each text, ordered by both."""
    words = find_words(LOWER[data], offsets)
    long_enough = [words.end - words.start > n for n in PREFIXES]
    hashes = [words.hash] + [words.hashes.of(words.start[w], words.start[w] + n) for n, w in zip(PREFIXES, long_enough, strict=True)]
    slots = np.concatenate([(h >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in hashes])
    text = np.concatenate([words.text] + [words.text[w] for w in long_enough])
    pairs = np.unique(text << SLOT_BITS | slots)
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def _term_slots(column: pa.Array) -> pa.Array:
    parts, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, data, offsets in blocks(column):
        text, slots = _terms(data, offsets)
        parts.append(slots)
        sizes.append(np.bincount(text, minlength=len(offsets) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(parts), pa.int32()))


@dataclass
class FactorizationMachine:
    """Weights and pair vectors of the chosen ``slots`` (sorted), with the intercept."""

    slots: np.ndarray
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        """x: one row per text, 1 where it has the term."""
        pairs = (x @ self.factors) ** 2 - x @ self.factors**2
        return self.intercept + x @ self.weights + 0.5 * pairs.sum(1)

    def of_terms(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """The same for sparse (text, term) pairs, without the intercept."""
        total = lambda values: np.bincount(text, weights=values, minlength=texts)
        pairs = sum(total(f[term]) ** 2 - total(f[term] ** 2) for f in self.factors.T)
        return total(self.weights[term]) + 0.5 * pairs


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(slots: np.ndarray, rows: list[np.ndarray], y: np.ndarray, factors: int, epochs: int, step: float, decay: float) -> FactorizationMachine:
    """AdaGrad on the logistic loss, in small batches; ``rows`` holds the positions in ``slots`` of each text."""
    random = np.random.default_rng(7)
    model = FactorizationMachine(slots, 0.0, np.zeros(len(slots)), random.normal(0, 0.05, (len(slots), factors)))
    seen_w, seen_v, seen_0 = np.full(len(slots), 1e-8), np.full(model.factors.shape, 1e-8), 1e-8
    batches = max(1, len(rows) // 128)
    for _ in range(max(epochs, LEAST_BATCHES // batches)):
        for batch in np.array_split(random.permutation(len(rows)), batches):
            x = np.zeros((len(batch), len(slots)))
            for i, r in enumerate(batch):
                x[i, rows[r]] = 1
            error = (_sigmoid(model.logits(x)) - y[batch]) / len(batch)
            used = x.any(0)
            grad_w = x.T @ error + decay * model.weights * used
            grad_v = x.T @ (error[:, None] * (x @ model.factors)) - (x.T @ error)[:, None] * model.factors + decay * model.factors * used[:, None]
            seen_w += grad_w**2
            seen_v += grad_v**2
            seen_0 += error.sum() ** 2
            model.weights -= step * grad_w / np.sqrt(seen_w)
            model.factors -= step * grad_v / np.sqrt(seen_v)
            model.intercept -= step * error.sum() / np.sqrt(seen_0)
    return model


def _paired_terms(slots: np.ndarray, chosen: np.ndarray, rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Those of ``slots``, not ``chosen`` yet, that are in a pair whose members meet more often under one label than their use explains; ``rows`` as in ``_fit``."""
    shares, beyond = [], []
    for label in (0, 1):
        x = np.zeros(((y == label).sum(), len(slots)), np.float32)
        for i, r in enumerate(np.flatnonzero(y == label)):
            x[i, rows[r]] = 1
        shares.append((x.T @ x) / np.float32(len(x)))
        beyond.append(shares[-1] - np.outer(x.mean(0), x.mean(0)))
    n0, n1 = (y == 0).sum(), (y == 1).sum()
    both = (shares[0] * n0 + shares[1] * n1) / (n0 + n1)
    error = np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n0 + 1 / n1))
    contrast = np.abs(beyond[1] - beyond[0]) / error
    np.fill_diagonal(contrast, 0)
    strongest = np.where(chosen, 0, contrast.max(0, initial=0))
    picks = np.argsort(-strongest, kind="stable")[:PAIR_PICKS]
    return slots[picks[strongest[picks] >= PAIR_CONTRAST]]


def train(
    documents: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL, model_terms: int = MODEL_TERMS,
    contrast: float = 4.0, factors: int = 4, epochs: int = 30, step: float = 0.1, decay: float = 1e-5,
) -> FactorizationMachine:
    """Fit the model on documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    A document labelled more than once counts as toxic if any label says so.
    ``contrast`` is the least standard score by which a term's use must differ
    between the labels.  The intercept is moved to the share of toxic documents
    among all labels, which the balanced sample hides.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for y in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = materialize(documents.select("doc_id", "text").join(sample, "doc_id").select("toxic", F.arrow_udf(_term_slots, "array<int>")("text").alias("slots")))

    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n0, n1 = n.get(0, 0), n.get(1, 0)
    prior = np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5))
    if not n0 or not n1:
        return FactorizationMachine(np.zeros(0, np.int64), float(prior), np.zeros(0), np.zeros((0, factors)))
    used = texts.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.sum("toxic").alias("k1"), F.count("*").alias("k"))
    share = F.col("k") / (n0 + n1)
    score = F.abs(F.col("k1") / n1 - (F.col("k") - F.col("k1")) / n0) / F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    used = materialize(used.filter(F.col("k") < n0 + n1).withColumn("score", score))
    chosen_by = lambda rows: np.sort(np.array([r.slot for r in rows.select("slot").collect()], np.int64))
    alone = chosen_by(used.filter(F.col("score") >= contrast).orderBy(F.desc("score"), "slot").limit(model_terms))
    frequent = chosen_by(used.orderBy(F.desc("k"), "slot").limit(PAIR_TERMS))

    def uses(slots: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text of the sample, the positions in ``slots`` of its terms, and its label."""
        wanted = F.array(*[F.lit(int(s)) for s in slots]) if len(slots) else F.array().cast("array<int>")
        rows = texts.select("toxic", F.array_intersect("slots", wanted).alias("slots")).collect()
        return [np.searchsorted(slots, np.array(r.slots, np.int64)) for r in rows], np.array([r.toxic for r in rows], float)

    slots = np.union1d(alone, _paired_terms(frequent, np.isin(frequent, alone), *uses(frequent))).astype(np.int64)
    model = _fit(slots, *uses(slots), factors, epochs, step, decay)
    model.intercept += float(prior - np.log(n1 / n0))
    return model


def score(text: Column | str, model: FactorizationMachine) -> Column:
    """The probability that each whole text is toxic."""

    @F.arrow_udf("double")
    def probabilities(column: pa.Array) -> pa.Array:
        out = np.full(len(column), model.intercept)
        for row, data, offsets in blocks(column):
            text, slots = _terms(data, offsets)
            at = np.searchsorted(model.slots, slots)
            hit = at < len(model.slots)
            hit[hit] = model.slots[at[hit]] == slots[hit]
            out[row : row + len(offsets) - 1] += model.of_terms(text[hit], at[hit], len(offsets) - 1)
        return pa.array(_sigmoid(out))

    return probabilities(text)
