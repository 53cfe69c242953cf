"""A latent space in which passages that use words of the same matter lie close.

It is spanned by the leading right singular vectors of all passages' weighted word counts,
from a randomised decomposition: every task multiplies its passages' part of the matrix with
random directions and back, and the sums are small enough for the driver to complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

DIMENSIONS = 64
#: Rows of the space, which bound its size; of a larger vocabulary some words share a row.
ROWS = 1 << 16
#: Passages multiplied together, and rows that travel together.
TOGETHER, SLAB = 256, 512


def weighted(passages: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that passages (rows of word numbers, 0 for none) touch, and a unit vector over these for each passage."""
    passage = np.nonzero(passages)[0]
    own, at = np.unique(passages[passages > 0] % ROWS, return_inverse=True)
    counts = np.bincount(passage * len(own) + at, minlength=len(passages) * len(own)).reshape(len(passages), len(own))
    values = counts.astype(np.float32) * weights[own]
    return own, values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


class LatentSpace:
    """Axes of the space, one row for each row of words, and the words' weights."""

    def __init__(self, weights: np.ndarray, axes: np.ndarray):
        self.weights, self.axes = weights, axes

    def place(self, passages: np.ndarray) -> np.ndarray:
        """The passages' directions in the space."""
        placed = [np.empty((0, self.axes.shape[1]), np.float32)]
        for first in range(0, len(passages), TOGETHER):
            own, values = weighted(passages[first:first + TOGETHER], self.weights)
            placed.append(values @ self.axes[own])
        latent = np.concatenate(placed)
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def row_weights(have: np.ndarray, n_documents: int) -> np.ndarray:
    """Inverse document frequencies of the rows, from the documents that have each word."""
    rows = np.bincount(np.arange(len(have)) % ROWS, have)
    return np.log((1 + n_documents) / (1 + np.minimum(rows, n_documents))).astype(np.float32)


def learn_space(texts: DataFrame, passages: Callable[[pa.RecordBatch], Iterator[np.ndarray]], weights: np.ndarray) -> LatentSpace:
    """The space of all passages that ``passages`` cuts from batches of ``texts``."""
    size = min(DIMENSIONS, len(weights))

    def directions() -> np.ndarray:
        return np.random.default_rng(13).standard_normal((len(weights), size), np.float32)

    def multiply(batches):
        random, total = directions(), np.zeros((len(weights), size), np.float32)
        for batch in batches:
            for rows in passages(batch):
                for first in range(0, len(rows), TOGETHER):
                    own, values = weighted(rows[first:first + TOGETHER], weights)
                    total[own] += values.T @ (values @ random[own])
        starts = [i for i in range(0, len(total), SLAB) if total[i:i + SLAB].any()]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array([total[i:i + SLAB].tobytes() for i in starts], pa.binary())],
                                         ["start", "sums"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = 0.0
        for sums in frame["sums"]:
            total = total + np.frombuffer(sums, np.float32).astype(np.float64)
        return pd.DataFrame({"start": frame["start"][:1], "sums": [total.tobytes()]})

    reached = np.zeros((len(weights), size))
    for row in texts.mapInArrow(multiply, "start int, sums binary").groupBy("start").applyInPandas(add, "start int, sums binary").collect():
        sums = np.frombuffer(row["sums"]).reshape(-1, size)
        reached[row["start"]:row["start"] + len(sums)] = sums
    values, vectors = np.linalg.eigh(directions().T.astype(np.float64) @ reached)
    strong = values > 1e-6 * max(values.max(), 1e-12)
    axes, _, _ = np.linalg.svd(reached @ (vectors[:, strong] / np.sqrt(values[strong])), full_matrices=False)
    return LatentSpace(weights, axes.astype(np.float32))
