"""Counting 64-bit keys inside a task, so that a shuffle gets each key once per task and not once per use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Tally:
    """Counts of keys; ``batches`` hands them over and starts anew."""

    def __init__(self, distinct: int = 1 << 21):
        self.distinct, self.parts, self.pending, self.full = distinct, [], 0, False

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.pending += len(self.parts[-1][0])
        if self.pending > self.distinct:
            self._merge()
            self.full = self.pending > self.distinct // 2

    def _merge(self) -> None:
        keys, inverse = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.bincount(inverse, weights=np.concatenate([n for _, n in self.parts]), minlength=len(keys)).astype(np.int64)
        self.parts, self.pending = [(keys, counts)], len(keys)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Record batches of ``key`` (signed) and ``n``."""
        if self.parts:
            self._merge()
            keys, counts = self.parts[0]
            for at in range(0, len(keys), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + (1 << 17)].view(np.int64)), pa.array(counts[at : at + (1 << 17)])], ["key", "n"])
        self.parts, self.pending, self.full = [], 0, False
