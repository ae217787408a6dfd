"""Vectorised work on the UTF-8 bytes of an Arrow text column.

A column's texts lie back to back in one buffer, so numpy can find and hash the
words of thousands of documents with a few passes over that buffer.  Blocks keep
those passes in cache and bound their memory (about 50 bytes per byte of text);
one text is never divided, so the longest text sets the largest block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Random 64-bit value per byte, from a fixed seed so that every task agrees.
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of a lower-cased word made of digits, letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

#: Bytes of a word that ends only at ASCII white space.
VISIBLE_BYTES = np.ones(256, bool)
VISIBLE_BYTES[9:14] = VISIBLE_BYTES[32] = False


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary()) if len(column) else pa.array([], pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1] or bytes(8), np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of whole texts, about ``block_bytes`` each."""
    data, offsets = utf8(column)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(rows, max(row + 1, end))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a block: the text each belongs to, its byte range and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray
    hashes: RollingHash


class RollingHash:
    """64-bit hashes of any substrings of a buffer, from one cumulative sum.

    The hash of a substring depends on its bytes alone: the sum of a random value
    per byte times a power of an odd base is divided by the power where it starts.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(RollingHash._powers) <= len(data):
            size = max(len(data) + 1, BLOCK_BYTES + 1)
            for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * RollingHash._powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * RollingHash._inverses[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """All words of a block, in order; ``data`` should be lower-cased with ``LOWER`` first."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]]  # a word ends where its text ends
    first[joined] = last[joined] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    bounds = np.searchsorted(start, offsets)
    per_text = np.diff(bounds)
    text = np.repeat(np.arange(len(per_text)), per_text)
    hashes = RollingHash(data)
    return Words(text, start, end, hashes.of(start, end), per_text, hashes)


def signed(h: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed ``bigint``."""
    return h.view(np.int64)
