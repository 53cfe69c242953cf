"""Score the quality of texts with a small convolutional network over their bytes.

The text's bytes pass learned filters; the strongest response of each filter within
a chunk feeds a hidden layer and a logit.  Chunks of 256 bytes that overlap by half
cover the whole text, and the mean of their logits gives one probability.  The
network is plain numpy, so it travels to the workers as a few arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.sampling import labelled_sample

#: Labelled documents that the network learns from, and the most characters that these have together.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 24_000_000
#: Chunks of each document that one epoch reads, each time at other places.
EPOCH_CHUNKS = 8
HALF_CHUNK = 128
#: Bytes that a filter sees, bytes between its places, and filters.
WIDTH, STEP, FILTERS, HIDDEN = 8, 2, 48, 16
EPOCHS = 12
#: Bytes that pass the network at a time.
SLICE_BYTES = 1 << 16


def _byte_codes() -> np.ndarray:
    """What a filter sees of a byte: its kind, and a code of its own that a letter's two cases share.

    Only the zeros behind a text have no code.
    """
    codes = np.zeros((256, 14), np.float32)
    for byte in range(1, 256):
        char = chr(byte) if byte < 128 else "é"
        codes[byte, :6] = char == " ", char == "\n", byte > 127, char.isupper(), char.isdigit(), not char.isalnum() and byte > 32
        own = ord(char.lower()) if byte < 128 else byte
        codes[byte, 6:] = [(own >> bit & 1) - 0.5 for bit in range(8)]
    return codes


CODES = _byte_codes()


def _windows(data: np.ndarray) -> np.ndarray:
    """What the filters see at every place of ``data`` (rows of bytes, each followed by WIDTH - STEP more)."""
    seen = np.lib.stride_tricks.sliding_window_view(CODES[data], WIDTH, axis=-2)[..., ::STEP, :, :]
    return seen.reshape(*seen.shape[:-2], -1)


def _evidence(n_bytes: np.ndarray) -> np.ndarray:
    """How far a text's logit counts: a few words say little, so they stay near the usual share of good texts."""
    return n_bytes / (n_bytes + HALF_CHUNK / 2)


class ByteNetwork:
    """Filters, hidden layer and output; ``slope`` and ``shift`` turn a text's mean logit into its log-odds."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).standard_normal
        inputs = WIDTH * CODES.shape[1]
        self.weights = [draw((inputs, FILTERS)) / np.sqrt(inputs), np.zeros(FILTERS),
                        draw((FILTERS, HIDDEN)) / np.sqrt(FILTERS), np.zeros(HIDDEN), draw(HIDDEN) / 4, np.zeros(1)]
        self.weights = [w.astype(np.float32) for w in self.weights]
        self.slope, self.shift = 1.0, 0.0

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each half chunk."""
        filters, bias = self.weights[:2]
        return (_windows(halves) @ filters).max(axis=1) + bias

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        _, _, inner, inner_bias, out, out_bias = self.weights
        return np.maximum(np.maximum(pooled, 0) @ inner + inner_bias, 0) @ out + out_bias

    def learn(self, texts: SampledTexts, epochs: int, seed: int = 0) -> None:
        """Adam on the logistic loss over chunks of the texts."""
        order, rates = np.random.default_rng(seed), (0.9, 0.99)
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for epoch in range(epochs):
            chunks, labels, weights = texts.chunks(order)
            for rows in np.array_split(order.permutation(len(chunks)), max(1, len(chunks) // 128)):
                step += 1
                rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - rates[1]**step) / (1 - rates[0]**step)
                for w, g, a, b in zip(self.weights, self._gradient(chunks[rows], labels[rows], weights[rows]), first,
                                      second, strict=True):
                    a += (1 - rates[0]) * (g - a)
                    b += (1 - rates[1]) * (g * g - b)
                    w -= rate * a / (np.sqrt(b) + 1e-7)

    def _gradient(self, chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        filters, bias, inner, inner_bias, out, out_bias = self.weights
        seen = _windows(chunks)
        answers = seen @ filters
        best = answers.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + bias, 0)
        hidden = np.maximum(pooled @ inner + inner_bias, 0)
        error = ((1 / (1 + np.exp(-(hidden @ out + out_bias))) - labels) * weights / len(labels)).astype(np.float32)
        to_hidden = np.outer(error, out) * (hidden > 0)
        to_pooled = to_hidden @ inner.T * (pooled > 0)
        at_best = seen[np.arange(len(chunks))[:, None], best]
        return [np.einsum("bfi,bf->if", at_best, to_pooled), to_pooled.sum(0), pooled.T @ to_hidden, to_hidden.sum(0),
                hidden.T @ error, error.sum(keepdims=True)]

    def calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        """Fit the log-odds of a text to its mean logit by Newton's method, lightly held to slope 1."""
        x = np.stack([logits, np.ones_like(logits)], axis=1).astype(np.float64)
        line = np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            slope = x.T @ (p - labels) + 0.5 * (line - (1, 0))
            line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), slope)
        self.slope, self.shift = map(float, line)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """One probability per text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_logits(texts) + self.shift, -30, 30)))

    def mean_logits(self, texts: list[bytes]) -> np.ndarray:
        """The mean logit of each whole text's chunks, as far as it counts."""
        halves = np.array([max(1, -(-len(t) // HALF_CHUNK)) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * HALF_CHUNK, b"\0") for t, n in zip(texts, halves, strict=True))
                             + bytes(WIDTH - STEP), np.uint8)
        rows = np.lib.stride_tricks.sliding_window_view(data, HALF_CHUNK + WIDTH - STEP)[::HALF_CHUNK]
        each = SLICE_BYTES // HALF_CHUNK
        found = np.concatenate([self.responses(rows[i:i + each]) for i in range(0, len(rows), each)])
        ends = np.cumsum(halves)
        last = np.zeros(len(found), bool)
        last[ends - 1] = True
        chunks = np.where(last[:, None], found, np.maximum(found, np.roll(found, -1, axis=0)))
        counted = ~last
        counted[(ends - 1)[halves == 1]] = True  # a short text is one chunk; elsewhere the last half is in the one before
        owner = np.repeat(np.arange(len(texts)), halves)[counted]
        total = np.bincount(owner, self.logits(chunks[counted]), len(texts))
        mean = total / np.bincount(owner, minlength=len(texts))
        return mean * _evidence(np.array([len(t) for t in texts]))


class SampledTexts:
    """Whole texts on end, each followed by a chunk of zeros."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        size = 2 * HALF_CHUNK + WIDTH - STEP
        self.lengths = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.lengths + size) - self.lengths - size
        self.windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(t + bytes(size) for t in texts), np.uint8), size)
        good = min(max(labels.mean(), 0.01), 0.99)
        self.labels, self.weights = labels, np.where(labels > 0, 0.5 / good, 0.5 / (1 - good)).astype(np.float32)

    def chunks(self, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunks from all over every text, elsewhere at each call, with their labels and weights."""
        n = np.minimum(EPOCH_CHUNKS, 1 + self.lengths // HALF_CHUNK)
        owner = np.repeat(np.arange(len(n)), n)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + draw.random(len(owner))) / n[owner]
        starts = self.begins[owner] + (place * np.maximum(0, self.lengths[owner] - 2 * HALF_CHUNK + 1)).astype(int)
        return self.windows[starts], self.labels[owner], self.weights[owner]


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork | None:
    """Train the network on the whole texts of a bounded sample of labelled documents (labels: doc_id, label 0 or 1).

    Either class weighs as much as the other in training; the probability is then
    fitted to the labels as they are.  None where no row has a text and a label.
    """
    sample = (labelled_sample(documents, labels, SAMPLE_DOCUMENTS, SAMPLE_CHARS)
              .select(F.encode("text", "UTF-8").alias("text"), "label").orderBy(F.xxhash64("text"), "label").toPandas())
    if sample.empty:
        return None
    texts, labels = [bytes(t) for t in sample["text"]], sample["label"].to_numpy(np.float32)
    network = ByteNetwork()
    network.learn(SampledTexts(texts, labels), EPOCHS)
    network.calibrate(np.concatenate([network.mean_logits(texts[i:i + 64]) for i in range(0, len(texts), 64)]), labels.astype(float))
    return network


def score_quality(documents: DataFrame, network: ByteNetwork | None, threshold: float = 0.3) -> DataFrame:
    """The probability that a text is good, from the whole text.

    Returns doc_id, score and predicted (1 from ``threshold`` on).  A null text is
    scored as an empty one; without a network every score is 0.5.
    """
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            scores, start, size = [], 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= SLICE_BYTES * 16 or end == len(texts):
                    part = texts[start:end]
                    scores.append(sent.value.score(part) if sent.value else np.full(len(part), 0.5))
                    start, size = end, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                             ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
