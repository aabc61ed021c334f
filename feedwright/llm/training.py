"""Small pieces that the trained text classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its key as text; it does not depend on the other rows."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their ids, with the label columns.

    The ids are chosen before any text is read.
    """
    chosen = docs.select("doc_id").join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def float_rows(values: pa.ChunkedArray) -> np.ndarray:
    """The 32-bit numbers stored in binary values, end to end, without an object for each value."""
    parts = []
    for chunk in values.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
        parts.append(np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[1]].view(np.float32))
    return np.concatenate(parts)


class Adam:
    """Gradient steps with running moments for a dictionary of weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradient.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.99**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
