"""Score texts for insults with a subsequence string kernel and a support vector machine.

Two words are alike by the three-letter subsequences that they share; a subsequence
counts less the wider it is spread, so an insult with gaps or inserted characters
stays close to the plain one.  A sentence's kernel is the sum over its words.  Landmark
words (Nyström's method) turn the kernel into coordinates, in which a linear machine
learns from labelled sentences.  A sentence's decision is then the sum of its words',
which workers remember in a few bytes each.

Labels belong to documents, and most sentences of a toxic document are harmless.  So
the machine learns first from all sentences, then with only the worst sentences of each
toxic document as positive ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.sampling import labelled_sample
from headway.session import fresh_folder

#: Labelled documents that the machine learns from, and the most characters that these have together.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 16_000_000
LANDMARKS = 160
#: Weight of each further character that a subsequence spans, and the widest span.
DECAY, SPAN = 0.6, 7
#: Longest stretch of a word or sentence scored at a time.
WORD_CHARS, SENTENCE_WORDS = 24, 16
#: Power of the kernel between words: the higher, the closer a word must be to count.
POWER = 4
#: Sentences of a toxic document that stay positive after the first round.
WORST_SENTENCES = 3
#: Words after which a worker starts afresh; each takes 12 bytes.
REMEMBERED_WORDS = 1_000_000
#: Characters of text scored together.
BATCH_CHARS = 1 << 20
#: Unknown words whose similarities are held at a time.
BATCH_WORDS = 1 << 13

SYMBOLS = 40
_SPELLED = re.compile(r"(?<!\S)(?:\w[ .\-_*]){2,}\w(?!\w)")
_SENTENCE = re.compile(r"(?<=[.!?])\s|\n")
_SIGNS = re.compile(r"[\W_]+")


#: 1 to 26 for letters, 27 and 28 for a word's edges, 29 to 39 for other Latin characters.
_SYMBOL_OF = np.array([b - 96 if 97 <= b <= 122 else 29 + b % 11 for b in range(256)], np.int32)
#: Letters of other scripts take turns with all symbols but the edges, so an alphabet's letters differ.
_OTHER_SYMBOLS = np.array([*range(1, 27), *range(29, SYMBOLS)], np.int32)


def word_sentences(text: str) -> list[set[str]]:
    """The different words of each sentence; letters spelled out one by one count as a word."""
    text = _SPELLED.sub(lambda m: re.sub(r"[ .\-_*]", "", m[0]), text.lower())
    found = []
    for sentence in _SENTENCE.split(text):
        words = sentence.split()
        found += [set(words[i:i + SENTENCE_WORDS]) for i in range(0, len(words), SENTENCE_WORDS)]
    return found


def _stretches(word: str) -> list[str]:
    word = word if word.isalpha() else _SIGNS.sub("", word)
    step = WORD_CHARS - SPAN
    return [word[i:i + WORD_CHARS] for i in range(0, max(1, len(word) - SPAN), step)] if word else []


def _by_length(words: list[str]):
    """Yield (positions, symbols) of all words of one length, edges included."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        points = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le", "replace"), np.uint32)
        inner = np.where(points < 256, _SYMBOL_OF[np.minimum(points, 255)], _OTHER_SYMBOLS[points % len(_OTHER_SYMBOLS)])
        symbols = np.full((len(at), n + 2), 27, np.int32)
        symbols[:, 1:-1] = inner.reshape(len(at), n)
        symbols[:, -1] = 28
        yield at, symbols


def _subsequences(symbols: np.ndarray):
    """Yield (codes, weight) of the three-symbol subsequences at each set of places."""
    n = symbols.shape[1]
    for i in range(n - 2):
        for k in range(i + 2, min(n, i + SPAN)):
            ends = symbols[:, i] * SYMBOLS**2 + symbols[:, k]
            for j in range(i + 1, k):
                yield ends + symbols[:, j] * SYMBOLS, DECAY ** (k - i - 2)


def project(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum each word's weighted rows of ``table`` (one per subsequence), scaled to the word's own size."""
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    for at, symbols in _by_length(words):
        for first in range(0, len(at), 4096):
            part = symbols[first:first + 4096]
            total, size = np.zeros((len(part), *table.shape[1:]), np.float32), 0.0
            for codes, weight in _subsequences(part):
                total += np.float32(weight) * table[codes]
                size += weight**2
            out[at[first:first + 4096]] = total / np.sqrt(size or 1.0)
    return out


def similarities(words: list[str], table: np.ndarray) -> np.ndarray:
    """Each word's kernel with every landmark: the share of common subsequences, sharpened."""
    found = project(words, table)
    np.maximum(found, 0, out=found)
    return np.power(found, POWER, out=found)


def _landmark_table(words: list[str]) -> np.ndarray:
    table = np.zeros((SYMBOLS**3, len(words)), np.float32)
    for at, symbols in _by_length(words):
        size = np.sqrt(sum(weight**2 for _, weight in _subsequences(symbols[:1])) or 1.0)
        for codes, weight in _subsequences(symbols):
            np.add.at(table, (codes, at), weight / size)
    return table


def _machine(sentences: DataFrame, start: np.ndarray, judge: np.ndarray | None, rounds: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method.

    Either label weighs as much as the other.  With a ``judge``, only the sentences of a toxic
    document that these weights find worst count.
    """
    w = start
    for _ in range(rounds):
        squares, sums = np.eye(len(w)), np.zeros(len(w))
        squares[-1, -1] = 1e-3
        found = _active_sums(sentences, w, judge).collect()
        for label, sign in ((0, -1), (1, 1)):
            own = [r for r in found if r["label"] == label]
            cost = 1000 / max(1, sum(r["n"] for r in own))
            for r in own:
                squares += cost * np.frombuffer(r["squares"]).reshape(squares.shape)
                sums += sign * cost * np.frombuffer(r["sums"])
        new = np.linalg.solve(squares, sums)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _active_sums(sentences: DataFrame, w: np.ndarray, judge: np.ndarray | None) -> DataFrame:
    """For each task and label: the sentences that count, and the sums over those that ``w`` doesn't yet tell clearly."""
    def add(batches):
        for batch in batches:
            said = {0: [], 1: []}
            for x, label in zip(batch.column("x"), batch.column("label").to_pylist(), strict=True):
                own = np.frombuffer(x.as_buffer(), np.float32).reshape(-1, len(w))
                if label and judge is not None:
                    own = own[np.argsort(-(own @ judge), kind="stable")[:WORST_SENTENCES]]
                said[int(label > 0)].append(own)
            rows = []
            for label, parts in said.items():
                squares, sums = np.zeros((len(w), len(w))), np.zeros(len(w))
                for own in np.array_split(np.concatenate(parts), 1 + sum(map(len, parts)) // 4096) if parts else []:
                    near = own[(own @ w) * (1 if label else -1) < 1].astype(np.float64)
                    squares += near.T @ near
                    sums += near.sum(axis=0)
                rows.append({"label": label, "n": sum(map(len, parts)), "squares": squares.tobytes(), "sums": sums.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"label": pa.int32(), "n": pa.int64(), "squares": pa.binary(), "sums": pa.binary()}))

    return sentences.mapInArrow(add, "label int, n long, squares binary, sums binary")


class WordValues:
    """Remembers a number for each of many words, under the word's 64-bit hash, in sorted arrays."""

    def __init__(self):
        self.hashes, self.values = np.empty(0, np.int64), np.empty(0, np.float32)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are known, and the values of these."""
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self)
        known[known] = self.hashes[at[known]] == hashes[known]
        return known, self.values[at[known]]

    def add(self, found: dict[str, float]) -> None:
        """Remember words that aren't known yet."""
        hashes, first = np.unique(np.fromiter(map(hash, found), np.int64, len(found)), return_index=True)
        at = np.searchsorted(self.hashes, hashes)
        self.values = np.insert(self.values, at, np.fromiter(found.values(), np.float32, len(found))[first])
        self.hashes = np.insert(self.hashes, at, hashes)


@dataclass
class ToxicityModel:
    """Weights of subsequences, of a sentence as such, and from a text's worst sentences to its log-odds."""

    table: np.ndarray
    weights: np.ndarray
    bias: float
    line: np.ndarray

    def __post_init__(self):
        self.known = WordValues()

    def word_values(self, words: set[str]) -> dict[str, float]:
        """What each word adds to its sentence's decision."""
        listed = list(words)
        known, values = self.known.find(listed)
        found = dict(zip(compress(listed, known), values.tolist(), strict=True))
        new = dict.fromkeys(compress(listed, ~known), 0.0)
        stretches = [(word, part) for word in new for part in _stretches(word)]
        stretches.sort(key=lambda s: len(s[1]))  # words of one length are worked on together
        for first in range(0, len(stretches), BATCH_WORDS):
            some = stretches[first:first + BATCH_WORDS]
            for (word, _), value in zip(some, (similarities([p for _, p in some], self.table) @ self.weights).tolist(), strict=True):
                new[word] = max(new[word], value) if new[word] else value
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = WordValues()
        self.known.add(new)
        return found | new

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: its worst sentence, the mean of its three worst, and 1."""
        read = [word_sentences(t) for t in texts]
        values = self.word_values({w for sentences in read for words in sentences for w in words})
        value, out = values.__getitem__, np.ones((len(texts), 3))
        for n, sentences in enumerate(read):
            worst = sorted((sum(map(value, words)) for words in sentences), reverse=True)[:3]
            worst += [0.0] * (3 - len(worst))
            out[n, :2] = worst[0] + self.bias, sum(worst) / 3 + self.bias
        return np.clip(out, -3, 3)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.line, -30, 30)))


def _in_parts(batches, size: int = BATCH_CHARS // 2):
    """Yield (texts, labels) of about ``size`` characters each."""
    for batch in batches:
        texts, labels, start, total = batch.column("text").to_pylist(), batch.column("label").to_pylist(), 0, 0
        for end, text in enumerate(texts, 1):
            total += len(text)
            if total >= size or end == len(texts):
                yield texts[start:end], labels[start:end]
                start, total = end, 0


def _landmarks(sample: DataFrame) -> list[str]:
    """Half of the landmarks are the words most tied to toxic documents, half are drawn from all."""
    def read(batches):
        for texts, labels in _in_parts(batches):
            own = [{p for said in word_sentences(t) for w in said for p in _stretches(w) if len(p) > 2} for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array([w for words in own for w in words], pa.string()),
                                              pa.array([y for words, y in zip(own, labels, strict=True) for _ in words], pa.int32())], ["word", "toxic"])

    folder = fresh_folder(sample.sparkSession, "labelled-words")
    (sample.mapInArrow(read, "word string, toxic int").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
     .write.parquet(folder))
    words = sample.sparkSession.read.parquet(folder)
    tie = (F.col("toxic") - F.col("n") / 2) * F.col("toxic") / (F.col("n") + 2)
    tied = [r["word"] for r in words.orderBy(tie.desc(), "word").limit(LANDMARKS // 2).collect()]
    drawn = [r["word"] for r in words.orderBy(F.xxhash64("word"), "word").limit(LANDMARKS).collect()]
    return tied + [w for w in drawn if w not in tied][:LANDMARKS - len(tied)]


def _sentence_coordinates(sample: DataFrame, landmarks: list[str], to_coordinates: np.ndarray) -> DataFrame:
    """Each text's label and its sentences (x) in the landmarks' coordinates and a 1, stored for the rounds of learning."""
    def place(batches):
        table = _landmark_table(landmarks)
        for texts, labels in _in_parts(batches):
            index: dict[str, int] = {}
            said = [[[index.setdefault(p, len(index)) for w in words for p in _stretches(w)] for words in word_sentences(t)] for t in texts]
            known, packed = similarities(list(index), table) @ to_coordinates, []
            for sentences in said:
                x = np.ones((len(sentences), known.shape[1] + 1), np.float32)
                for row, own in zip(x, sentences, strict=True):
                    row[:-1] = known[own].sum(axis=0)
                packed.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(labels, pa.int32())], ["x", "label"])

    folder = fresh_folder(sample.sparkSession, "labelled-sentences")
    sample.mapInArrow(place, "x binary, label int").write.parquet(folder)
    return sample.sparkSession.read.parquet(folder)


def fit(sample: DataFrame) -> ToxicityModel | None:
    """Learn from texts of either label (text, label 0 or 1); None unless both occur.

    Tasks read the texts and sum up what each round of learning needs; the driver holds sums only.
    """
    if sample.select("label").distinct().count() < 2:
        return None
    landmarks = _landmarks(sample)
    if not landmarks:
        return None
    table = _landmark_table(landmarks)
    values, vectors = np.linalg.eigh(similarities(landmarks, table).astype(np.float64))
    strong = values > 1e-3 * values.max()
    to_coordinates = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    sentences = _sentence_coordinates(sample, landmarks, to_coordinates)
    w = _machine(sentences, np.zeros(to_coordinates.shape[1] + 1), None)
    for _ in range(2):
        w = _machine(sentences, w, w)
    model = ToxicityModel(table, to_coordinates @ w[:-1].astype(np.float32), float(w[-1]), np.zeros(3))
    model.line = _log_odds(*_text_features(sample, model))
    return model


def _text_features(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The features of every whole text of the sample, and its label."""
    sent = sample.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        for texts, labels in _in_parts(batches):
            found = sent.value.features(texts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T] + [pa.array(labels, pa.int32())], ["worst", "mean", "one", "label"])

    rows = sample.mapInArrow(read, "worst double, mean double, one double, label int").toPandas().sort_values(["label", "worst", "mean"])
    sent.destroy()
    return rows[["worst", "mean", "one"]].to_numpy(), rows["label"].to_numpy()


def _log_odds(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    line = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(line)),
                                x.T @ (p - labels) + 0.1 * line)
    return line


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from the whole texts of a bounded sample of labelled documents (labels: doc_id, label 0 or 1).

    None where either label is missing.
    """
    return fit(labelled_sample(documents, labels, SAMPLE_DOCUMENTS, SAMPLE_CHARS))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """The probability that a text is toxic, from the whole text.

    Returns doc_id, score and predicted (1 from ``threshold`` on).  A null text is
    scored as an empty one; without a model every score is 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            part, scores, size = [], [np.empty(0)], 0
            for end, text in enumerate(batch.column("text"), 1):
                part.append(text.as_py() or "")
                size += len(part[-1])
                if size >= BATCH_CHARS or end == len(batch):
                    scores.append(sent.value.score(part) if sent.value else np.zeros(len(part)))
                    part, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
