"""Language identification by multinomial naive Bayes over hashed character trigrams.

The counts come from every labelled document; each task adds up its own before
anything is shuffled.  The resulting matrix of log-probabilities has a fixed
number of slots per language, so it can be sent to every task.

Texts that are null or hold no letter have no language (``und``).  Bytes that are not valid
UTF-8 count as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.text_bytes import LOWER, blocks

UNKNOWN = "und"
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
_SPACE = 32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of the trigram around every letter; whatever is no letter counts as a space."""
    data = LOWER[data]
    first_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    bounds = first_bytes[offsets]
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letter = ((chars >= 97) & (chars <= 122)) | (chars >= 0xC0)
    chars = np.where(letter, chars, np.uint32(_SPACE))
    before, after = np.full_like(chars, _SPACE), np.full_like(chars, _SPACE)
    before[1:], after[:-1] = chars[:-1], chars[1:]
    inner = bounds[1:-1]
    before[inner[inner < len(chars)]] = _SPACE
    after[inner[inner > 0] - 1] = _SPACE
    mixed = (before * np.uint32(0x9E3779B1) ^ chars) * np.uint32(0x85EBCA77) ^ after
    slots = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - SLOT_BITS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return text[letter], slots[letter].astype(np.int64)


@dataclass
class LanguageModel:
    """``log_probs[i]`` holds the log-probability of every slot in ``languages[i]``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, data, offsets in blocks(batch.column("text")):
            here = langs[row : row + len(offsets) - 1]
            names = sorted(set(here))
            code = np.array([names.index(x) for x in here])
            text, slots = _trigrams(data, offsets)
            found = np.bincount(code[text] * SLOTS + slots, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
            for i, name in enumerate(names):
                total = counts.setdefault(name, np.zeros(SLOTS + 1, np.int64))
                total[:SLOTS] += found[i]
                total[SLOTS] += here.count(name)
    for name, total in counts.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots], pa.int64())],
            ["lang", "slot", "n"],
        )


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows where either is null teach nothing."""
    rows = labelled.select(F.make_valid_utf8("text").alias("text"), F.make_valid_utf8("lang").alias("lang")).dropna()
    counts = rows.mapInArrow(_count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = np.asarray(table["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    matrix = np.zeros((len(languages), SLOTS + 1))
    if languages:
        matrix[np.searchsorted(np.array(languages, dtype=object), names), table["slot"].to_numpy()] = table["n"].to_numpy()
    texts, grams = matrix[:, SLOTS], matrix[:, :SLOTS] + smoothing
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(1, keepdims=True)))


def _letters(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter."""
    found = np.zeros(len(column), bool)
    for row, data, offsets in blocks(column):
        seen = np.zeros(len(data) + 1, np.int64)
        lower = LOWER[data]
        np.cumsum((lower >= 97) & (lower <= 122), out=seen[1:])
        found[row : row + len(offsets) - 1] = np.diff(seen[offsets]) > 0
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(c.isalpha() for c in column[i].as_py() or "")
    return found


def has_letters(text: Column | str) -> Column:
    """Whether each text holds a letter; null ones don't."""

    @F.arrow_udf("boolean")
    def letters(column: pa.Array) -> pa.Array:
        return pa.array(_letters(column))

    return letters(F.make_valid_utf8(text))


def predict(text: Column | str, model: LanguageModel) -> Column:
    """A struct per text: ``lang_pred``, and ``score``, the share of the probability the language gets.

    The score is zero only where no language is known.
    """

    @F.arrow_udf("lang_pred string, score double")
    def languages(column: pa.Array) -> pa.Array:
        best, share = np.zeros(len(column), np.int64), np.zeros(len(column))
        known = _letters(column) if model.languages else np.zeros(len(column), bool)
        for row, data, offsets in blocks(column) if model.languages else ():
            texts = len(offsets) - 1
            of, slots = _trigrams(data, offsets)
            logs = np.stack([np.bincount(of, weights=probs[slots], minlength=texts) for probs in model.log_probs]) + model.log_priors[:, None]
            best[row : row + texts] = logs.argmax(0)
            share[row : row + texts] = 1 / np.exp(logs - logs.max(0)).sum(0)
        names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), known.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))], ["lang_pred", "score"])

    # else a filter on the result makes Spark judge every text twice, in two Python processes per task
    return languages.asNondeterministic()(F.make_valid_utf8(text))
