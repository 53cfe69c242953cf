"""Passages that repeat themselves: runs, in which the words keep a period.

A run is a stretch of words that repeats with its smallest period q, is at least ``3 * q``
and ``LEAST_LENGTH`` words long, and keeps that period with neither neighbour.

Runs come from a suffix automaton.  Its suffix links form a tree, in which the
suffixes of each prefix are a path to the root.  The words are taken in turn; each
recolours its path with its own position, as the access operation of a link-cut tree does.
Where a part of the path has an older colour, its suffixes last ended there: if they are no
shorter than the distance, both occurrences touch, a square, whose start and period stay the
same for as long as the run lasts.

The automaton sees only stretches whose words all lie in repeated windows of
``WINDOW`` words, close enough for a run.  Every run is such a stretch or lies within one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 24
#: A run of 24 words or of three periods has two windows of 16 words that are a period apart.
WINDOW = 16
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_stretches(words: Sequence[bytes]) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which no run can lie."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return _narrowed(codes, 0)


def _narrowed(codes: np.ndarray, offset: int) -> list[tuple[int, int]]:
    n = len(codes)
    if n < LEAST_LENGTH:
        return []
    windows, width = codes, 1
    while width < WINDOW:
        windows = windows[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + windows[width:]
        width *= 2
    order = np.argsort(windows, kind="stable")
    near = (windows[order][1:] == windows[order][:-1]) & (np.diff(order) <= n // 3)
    edges = np.zeros(n + 1, np.int64)
    for start in (order[1:][near], order[:-1][near]):
        np.add.at(edges, start, 1)
        np.add.at(edges, start + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
    bounds = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    if len(bounds) == 1 and bounds[0][1] - bounds[0][0] == n:
        return [(offset, offset + n)]
    # A shorter stretch has room for shorter periods only, which may rule out more.
    return [found for start, end in bounds.tolist() for found in _narrowed(codes[start:end], offset + start)]


class SuffixPaths:
    """The suffix automaton of a list of words, and the paths of its suffixes in a link-cut tree.

    States are numbers from 1; 0 stands for none.  A preferred path of the tree is a splay
    tree, whose top has the path's colour: one more than the position that it was recoloured for.
    """

    def __init__(self, words: Sequence[bytes]):
        self.length, self.link = [0, 0], [0, 0]
        self.prefixes: list[int] = []
        moves: list[dict] = [{}, {}]
        length, link, last = self.length, self.link, 1
        for word in words:
            state = len(length)
            length.append(length[last] + 1)
            link.append(1)
            moves.append({})
            at = last
            while at and word not in moves[at]:
                moves[at][word] = state
                at = link[at]
            if at:
                to = moves[at][word]
                if length[to] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[to])
                    moves.append(moves[to].copy())
                    while at and moves[at].get(word) == to:
                        moves[at][word] = copy
                        at = link[at]
                    link[to] = link[state] = copy
                else:
                    link[state] = to
            last = state
            self.prefixes.append(state)
        self.up = link.copy()
        self.left, self.right, self.colour = [0] * len(length), [0] * len(length), [0] * len(length)

    def _splay(self, x: int) -> None:
        up, left, right, colour = self.up, self.left, self.right, self.colour
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            inner = z and (left[z] == y or right[z] == y)
            turns = ((y, x),) if not inner else ((z, y), (y, x)) if (left[z] == y) == (left[y] == x) else ((y, x), (z, x))
            for parent, child in turns:
                above = up[parent]
                if left[parent] == child:
                    moved = left[parent] = right[child]
                    right[child] = parent
                else:
                    moved = right[parent] = left[child]
                    left[child] = parent
                if moved:
                    up[moved] = parent
                up[parent], up[child] = child, above
                if above and left[above] == parent:
                    left[above] = child
                elif above and right[above] == parent:
                    right[above] = child
                else:
                    colour[child] = colour[parent]

    def recolour(self, position: int) -> Iterator[tuple[int, int]]:
        """Colour the path of the prefix that ends at ``position``; give (older position, longest suffix) of its parts."""
        up, right, colour = self.up, self.right, self.colour
        x, below, new = self.prefixes[position], 0, position + 1
        while x:
            self._splay(x)
            if right[x]:
                colour[right[x]] = colour[x]
            if colour[x]:
                yield colour[x] - 1, self.length[x]
            right[x] = below
            colour[x] = new
            below, x = x, up[x]


def find_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period."""
    runs = []
    for first, end in repeated_stretches(words):
        paths, ends = SuffixPaths(words[first:end]), {}
        for position in range(end - first):
            for before, longest in paths.recolour(position):
                period = position - before
                if longest >= 2 * period and longest + period >= LEAST_LENGTH:
                    ends[position + 1 - longest - period, period] = position + 1
        runs += [(first + start, stop - start, period) for (start, period), stop in ends.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> bytes:
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words)


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for text in batch.column("text").cast(pa.binary()):
            words = (text.as_py() or b"").split()
            runs = find_runs(words)
            found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
            collapsed.append(_without_repeats(words, runs))
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                              ["doc_id", "runs", "collapsed"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document's runs and its text without the repeats: doc_id, runs, collapsed.

    ``runs`` has the first word, length and period of each run in words, by start and period.
    ``collapsed`` keeps every word that no run holds behind its first period, with single spaces
    between.  Words are divided by ASCII white space.  Null and empty texts have no run and an
    empty ``collapsed``.  Rows with the same or no id are texts of their own.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _runs_of_batches, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def passage_digests(found: DataFrame) -> DataFrame:
    """Each document's runs in figures, to compare them with those of another program.

    Returns doc_id, n_runs, start, length, period and exponent_milli of the run with the most
    repeats (the first of equals), runs_sha256 (a line ``start,length,period`` for each run)
    and collapsed_sha256.
    """
    most = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
