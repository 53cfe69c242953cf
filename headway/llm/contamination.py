"""Find benchmark items in documents, reworded ones too, by latent semantic retrieval.

1. Documents are read as overlapping passages.  Of their words, only those of the
   benchmark count, weighted by how few documents have them.
2. A randomised singular value decomposition of all passages gives a latent space.
   Passages near an item by their cosine there are candidates.
3. The space holds little of very rare words, and a short item in a long passage may lie
   far from it.  So an index of every item's rarest words adds all passages that have enough of its words.
4. A candidate must hold enough of the item's words in the item's order (longest common
   subsequence), and they must not be common words only.  Where many are reworded, the
   item's answer, its last words, must be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.latent import LatentSpace, learn_space, row_weights
from headway.llm.shingles import SIGNS, word_hashes
from headway.session import fresh_folder

#: Words of a passage; each begins half a passage after the last, so it holds any item part of half its size.
PASSAGE_WORDS = 128
#: Shares of an item's words found in order: enough alone, or enough with the answer.
SAME_SHARE, REWORDED_SHARE = 0.8, 0.6
ANSWER_WORDS = 5
#: Least cosine of a candidate in the latent space, and the share of words in order that one with the answer needs.
LEAST_COSINE, NEAR_SHARE = 0.3, 0.4
#: The words of a shorter item must be too rare to be together by chance.
FEW_WORDS = 8
#: Least share of an item's weight that the words found must have; common words alone have less.
WEIGHT_SHARE = 1 / 3
#: An item's words count as together within so many times its length.
SPREAD = 8
#: Rare words of an item that a passage must have before the others are looked up.
RARE_WORDS = 3
#: Passages searched together, and the index entries that they may reach at a time.
TOGETHER, REACHED = 1024, 1 << 21
#: Benchmark words searched for in one go; the driver and every task hold them.
BLOCK_WORDS = 1_000_000


@dataclass
class Benchmark:
    """Items cut into parts of at most half a passage; words are numbered from 1."""

    words: np.ndarray
    items: list
    parts: list[np.ndarray]

    @classmethod
    def blocks(cls, benchmark: DataFrame) -> Iterator[Benchmark]:
        """The benchmark in blocks of about ``BLOCK_WORDS`` words, dealt by a hash of the items."""
        rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
        n = (rows.agg(F.sum(F.size(F.split("text", r"[\s\p{Punct}]+")))).first()[0] or 0) // BLOCK_WORDS + 1
        for i in range(n):
            known = cls.read(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i))
            if known:
                yield known

    @classmethod
    def read(cls, rows: DataFrame) -> Benchmark | None:
        half, items, parts = PASSAGE_WORDS // 2, [], []
        for row in rows.orderBy("item_id", "text").collect():
            hashes = word_hashes(row["text"], SIGNS)
            for part in np.array_split(hashes, -(-len(hashes) // half)) if len(hashes) else ():
                items.append(row["item_id"])
                parts.append(part)
        if not parts:
            return None
        words = np.unique(np.concatenate(parts))
        return cls(words, items, [np.searchsorted(words, p) + 1 for p in parts])

    def numbers(self, text: str) -> np.ndarray:
        """The text's words as numbers, 0 for those that no item has."""
        hashes = word_hashes(text, SIGNS)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0).astype(np.int32)


def word_frequencies(documents: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """How many documents have each benchmark word, by its number."""
    sent = documents.sparkSession.sparkContext.broadcast(benchmark)

    def count(batches):
        total = np.zeros(len(sent.value.words) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total[np.unique(sent.value.numbers(text.as_py() or ""))] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    have = np.zeros(len(benchmark.words) + 1, np.int64)
    have[rows["word"]] = rows["n"]
    return have


def passages(texts: list[np.ndarray]):
    """Yield the passages of texts given as word numbers: owner, start (in words) and a row of numbers for each."""
    half = PASSAGE_WORDS // 2
    halves = np.array([max(2, -(-len(t) // half)) for t in texts])
    begins = np.cumsum(halves) - halves
    laid = np.zeros(halves.sum() * half, np.int32)
    for text, begin in zip(texts, begins * half, strict=True):
        laid[begin:begin + len(text)] = text
    laid = laid.reshape(-1, half)
    owners = np.repeat(np.arange(len(texts)), halves)
    firsts = np.flatnonzero(owners[1:] == owners[:-1])
    for i in range(0, len(firsts), TOGETHER):
        at = firsts[i:i + TOGETHER]
        yield owners[at], (at - begins[owners[at]]) * half, np.hstack([laid[at], laid[at + 1]])


def words_in_order(part: np.ndarray, numbers: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``part``."""
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(part)) - 1
    row = full
    for word in numbers.tolist():
        if word in places:
            same = row & places[word]
            row = (row + same | row - same) & full
    return len(part) - row.bit_count()


class Index:
    """The parts of a benchmark by their rarest words.

    A passage that holds a part has at least ``need`` of its words.  So of the part's
    rarest words, as many as it may lack and ``least`` more, it has ``least``.
    """

    def __init__(self, benchmark: Benchmark, have: np.ndarray, n_documents: int):
        self.parts = benchmark.parts
        self.by_chance = np.log(n_documents) if n_documents else 0.0
        self.answers = np.array([np.resize(p[-ANSWER_WORDS:], ANSWER_WORDS) for p in self.parts])
        self.weights = np.log((1 + n_documents) / (1 + np.minimum(have, n_documents)))
        self.telling = np.array([self.weights[np.unique(a)].sum() for a in self.answers]) >= self.by_chance
        self.lengths = np.array([len(p) for p in self.parts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate(self.parts)
        self.need = np.ceil(REWORDED_SHARE * self.lengths - 1e-9).astype(int)
        self.least = np.minimum(RARE_WORDS, self.need)
        owners = np.repeat(np.arange(len(self.parts)), self.lengths)
        order = np.lexsort((self.words, have[self.words], owners))
        rare = np.arange(len(order)) - self.starts[owners] < (self.lengths - self.need + self.least)[owners]
        entries, self.times = np.unique(self.words[order][rare] * len(self.parts) + owners[rare], return_counts=True)
        word, self.posted = np.divmod(entries, len(self.parts))
        self.begins = np.searchsorted(word, np.arange(len(have) + 1))

    def candidates(self, rows: np.ndarray) -> list[tuple[int, int]]:
        """All pairs of a passage (a row of word numbers) and a part of which it has enough words, in any order."""
        ordered = np.sort(rows, axis=1)
        new = ordered > 0
        new[:, 1:] &= ordered[:, 1:] != ordered[:, :-1]
        row, word = np.nonzero(new)[0], ordered[new].astype(np.int64)
        n = self.begins[word + 1] - self.begins[word]
        if n.sum() > REACHED and len(rows) > 1:
            half = len(rows) // 2
            return self.candidates(rows[:half]) + [(r + half, p) for r, p in self.candidates(rows[half:])]
        at = np.repeat(self.begins[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, inverse = np.unique(np.repeat(row, n) * len(self.parts) + self.posted[at], return_inverse=True)
        passage, part = np.divmod(pairs, len(self.parts))
        likely = np.bincount(inverse, self.times[at], len(pairs)) >= self.least[part]
        passage, part = passage[likely], part[likely]
        found, present = [], row * len(self.weights) + word
        for first in range(0, len(part), REACHED // PASSAGE_WORDS):
            own, there = part[first:first + REACHED // PASSAGE_WORDS], passage[first:first + REACHED // PASSAGE_WORDS]
            n = self.lengths[own]
            begins = np.cumsum(n) - n
            sought = np.repeat(there, n) * len(self.weights) + self.words[np.repeat(self.starts[own] - begins, n) + np.arange(n.sum())]
            has = present[np.minimum(np.searchsorted(present, sought), len(present) - 1)] == sought
            enough = np.add.reduceat(has, begins, dtype=int) >= self.need[own]
            found += zip(there[enough].tolist(), own[enough].tolist(), strict=True)
        return found

    def with_answer(self, rows: np.ndarray, passage: np.ndarray, part: np.ndarray) -> list[tuple[int, int]]:
        """Those of the given pairs whose passage has all words of the part's answer, unless they are common words."""
        passage, part = passage[self.telling[part]], part[self.telling[part]]
        size = len(self.weights)
        present = np.unique(np.arange(len(rows))[:, None] * size + rows)
        sought = passage[:, None] * size + self.answers[part]
        has = present[np.minimum(np.searchsorted(present, sought), len(present) - 1)] == sought
        whole = has.all(axis=1)
        return list(zip(passage[whole].tolist(), part[whole].tolist(), strict=True))

    def found_share(self, part: np.ndarray, numbers: np.ndarray, reworded: float = REWORDED_SHARE) -> float:
        """The share of a part's words that a passage holds in order; 0 where that isn't enough.

        ``reworded`` is enough where the answer is there too.
        """
        width, best = SPREAD * len(part), 0.0
        for start in range(0, max(1, len(numbers) - width // 2), width // 2):
            near = numbers[start:start + width]
            share = words_in_order(part, near) / len(part)
            answer = part[-ANSWER_WORDS:]
            if share >= SAME_SHARE or share >= reworded and words_in_order(answer, near) == len(answer):
                found = part[np.isin(part, near)]
                telling = len(part) >= FEW_WORDS or self.weights[np.unique(found)].sum() >= self.by_chance
                if telling and self.weights[found].sum() >= WEIGHT_SHARE * self.weights[part].sum():
                    best = max(best, share)
        return best


def batch_passages(benchmark: Benchmark, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the passages of a batch of texts that have words of the benchmark: owner, start and a row of numbers for each."""
    own, owners, size = [], [], 0
    for n, text in enumerate(texts, 1):
        numbers = benchmark.numbers(text.as_py() or "")
        if numbers.any():
            own.append(numbers)
            owners.append(n - 1)
            size += len(numbers)
        if own and (size >= TOGETHER * PASSAGE_WORDS // 2 or n == len(texts)):
            for owner, start, rows in passages(own):
                yield np.array(owners)[owner], start, rows
            own, owners, size = [], [], 0


def passage_space(documents: DataFrame, benchmark: Benchmark, weights: np.ndarray) -> LatentSpace:
    """The latent space of all passages of the documents."""
    sent = documents.sparkSession.sparkContext.broadcast(benchmark)
    return learn_space(documents.select("text"), lambda batch: (rows for _, _, rows in batch_passages(sent.value, batch.column("text"))), weights)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded.

    Takes documents (doc_id, text) and benchmark (item_id, text).  Returns a row per
    document and item: doc_id, item_id, start (the word where the best passage begins),
    cosine (in the latent space) and found_share (of the item's words, in order).  An
    item of more than half a passage is found by any of its parts.  Null and empty texts
    match nothing; without documents or items the result is empty.
    """
    spark = documents.sparkSession
    types = [f"{c} {d.schema[c].dataType.simpleString()}" for d, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"{types[0]}, {types[1]}, start long, cosine double, found_share double"
    n_documents, folder = documents.count(), fresh_folder(spark, "benchmark-items")
    spark.createDataFrame([], schema).write.parquet(folder)
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    def search(batches):
        items, index, space, aims = sent.value
        for batch in batches:
            rows = []
            for owner, start, words in batch_passages(items, batch.column("text")):
                cosines = space.place(words) @ aims.T
                near = dict.fromkeys(index.with_answer(words, *np.nonzero(cosines >= LEAST_COSINE)), NEAR_SHARE)
                for (at, part), reworded in (dict.fromkeys(index.candidates(words), REWORDED_SHARE) | near).items():
                    share = index.found_share(index.parts[part], words[at], reworded)
                    if share:
                        rows.append((owner[at], items.items[part], start[at], float(cosines[at, part]), share))
            at, *columns = zip(*rows, strict=True) if rows else ([],) * 5
            kinds = (item_type, pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at, pa.int64())),
                                              *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                             ["doc_id", "item_id", "start", "cosine", "found_share"])

    for known in Benchmark.blocks(benchmark):
        have = word_frequencies(documents, known)
        space = passage_space(documents, known, row_weights(have, n_documents))
        laid = np.zeros((len(known.parts), PASSAGE_WORDS // 2), np.int32)
        for row, part in zip(laid, known.parts, strict=True):
            row[:len(part)] = part
        sent = spark.sparkContext.broadcast((known, Index(known, have, n_documents), space, space.place(laid)))
        documents.select("doc_id", "text").mapInArrow(search, schema).write.mode("append").parquet(folder)
        sent.destroy()
    best = F.max_by(F.struct("start", "cosine", "found_share"), F.struct("found_share", "cosine", -F.col("start")))
    return (spark.read.schema(schema).parquet(folder).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.*"))
