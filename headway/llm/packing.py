"""Pack documents into training sequences of a fixed number of tokens.

The plan works on the number of pieces of each length, of which there are at most
as many as a sequence has tokens, so its size doesn't grow with the corpus:

1. Long pieces are sorted and cut into groups of equal cardinality; every length
   counts as the longest of its group.
2. With those few sizes, configurations (which sizes share a sequence) are chosen
   one after the other: the longest remaining size with the fullest complement,
   used as often as the groups allow.
3. The actual lengths replace the rounded ones, which frees the rounding.
4. Short pieces go, longest first, where they leave the least room.

Documents then take their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.encoding import PieceEncoder, spans
from headway.session import fresh_folder

SEQUENCE_TOKENS = 4096
#: Id that closes every document.
END_ID = 1
#: Groups into which the long pieces are rounded.
SIZE_GROUPS = 200
#: Pieces longer than this share of a sequence are long.
LONG_SHARE = 1 / 8
#: Parts into which the pieces of one length are split while they are ranked.
RANK_PARTS = 64


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(documents: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every document, close it with ``END_ID`` and cut it into pieces of ``capacity`` ids.

    Only documents with more ids are cut.  Returns doc_id, piece, start, length and
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers).
    """
    encoder = documents.sparkSession.sparkContext.broadcast(PieceEncoder(Path(vocabulary_file).read_text(), _as_bytes))
    step = 4 * capacity

    def encode(batches):
        ids_of = encoder.value
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            last = []

            def parts():
                for text in texts:
                    own = list(spans(text or ""))
                    last.extend(n == len(own) for n in range(1, len(own) + 1))
                    yield from own

            rows, row, held, piece = [], 0, b"", 0
            joined = (pc.binary_join(found, b"") for found in ids_of.values(parts()))
            for n, ids in enumerate(chain.from_iterable(joined)):
                held += ids.as_py()
                if last[n]:
                    held += _as_bytes([END_ID])
                while len(held) > step or last[n] and held:
                    rows.append((doc_ids[row], piece, piece * capacity, len(held[:step]) // 4,
                                 zlib.crc32(held[:step])))
                    held, piece = held[step:], piece + 1
                if last[n]:
                    row, piece = row + 1, 0
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select("doc_id", "text")
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long")


class _Group:
    """The pieces of one rounding group, as runs of (length, number), longest first."""

    def __init__(self, runs: list[list[int]]):
        self.runs = runs
        self.size = runs[0][0]
        self.left = sum(n for _, n in runs)

    def take(self, n: int) -> list[tuple[int, int]]:
        self.left -= n
        taken = []
        while n:
            length, there = self.runs[0]
            m = min(n, there)
            taken.append((length, m))
            n -= m
            if m == there:
                self.runs.pop(0)
            else:
                self.runs[0][1] -= m
        return taken


def _equal_groups(counts: dict[int, int], groups: int) -> list[_Group]:
    each = max(1, -(-sum(counts.values()) // groups))
    made, runs, size = [], [], 0
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            m = min(n, each - size)
            runs.append([length, m])
            n, size = n - m, size + m
            if size == each:
                made.append(_Group(runs))
                runs, size = [], 0
    return made + ([_Group(runs)] if runs else [])


def _fullest(sizes: list[int], room: int) -> list[int]:
    """Indexes into ``sizes``, repeats allowed, whose total is the largest up to ``room``."""
    levels = [np.zeros(room + 1, np.int32)]
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    best = 0
    for _ in range(room // min(sizes)) if sizes else ():
        came, new = np.full(room + 1, -1, np.int32), np.zeros(room + 1, bool)
        for i, size in enumerate(sizes):
            if size <= room:
                hit = reached[:room + 1 - size]
                came[size:][hit] = i
                new[size:] |= hit
        levels.append(came)
        reached = new
        if not new.any():
            break
        top = int(np.flatnonzero(new)[-1])
        if top > best:
            best, depth = top, len(levels) - 1
        if best == room:
            break
    chosen, total = [], best
    for level in reversed(levels[1:depth + 1]) if best else ():
        chosen.append(int(level[total]))
        total -= sizes[chosen[-1]]
    return chosen


def plan_places(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = SIZE_GROUPS) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of every length.

    Each row gives ``n`` pieces of ``length``, from rank ``rank`` on, their places:
    ``copies`` in each sequence from ``sequence`` on, the first at ``offset``.
    """
    places: list[tuple[int, int, int, int, int, int]] = []
    rank: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    sequences = 0

    def place(length: int, n: int, copies: int, sequence: int, offset: int) -> None:
        places.append((length, rank[length], n, copies, sequence, offset))
        rank[length] += n

    least = int(capacity * LONG_SHARE)
    by_group = _equal_groups({k: v for k, v in counts.items() if k > least}, groups)
    while by_group:
        longest = by_group[0]
        chosen = [longest, *(by_group[i] for i in _fullest([g.size for g in by_group], capacity - longest.size))]
        needs = defaultdict(int)
        for g in chosen:
            needs[id(g)] += 1
        while any(needs[id(g)] > g.left for g in chosen):  # a group with fewer pieces than one sequence would take
            gone = next(g for g in reversed(chosen) if needs[id(g)] > g.left)
            chosen.pop(len(chosen) - 1 - chosen[::-1].index(gone))
            needs[id(gone)] -= 1
        times = min(g.left // needs[id(g)] for g in chosen)
        slots = [g.take(times) for g in chosen]
        done = 0
        while done < times:  # sequences whose pieces have equal lengths
            same = min(slot[0][1] for slot in slots)
            offset = 0
            for slot in slots:
                length, n = slot[0]
                place(length, same, 1, sequences + done, offset)
                offset += length
                slot[0] = (length, n - same)
                if n == same:
                    slot.pop(0)
            rooms[capacity - offset].append((sequences + done, same))
            done += same
        sequences += times
        by_group = [g for g in by_group if g.left]

    for length in sorted((k for k in counts if k <= least), reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                new = -(-left // (capacity // length))
                rooms[capacity].append((sequences, new))
                sequences += new
                room = capacity
            first, there = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            copies = min(room // length, left)
            used = min(there, left // copies)
            place(length, used * copies, copies, first, capacity - room)
            left -= used * copies
            if room > copies * length:
                rooms[room - copies * length].append((first, used))
            if there > used:
                rooms[room].append((first + used, there - used))
    return pd.DataFrame(places, columns=["length", "rank", "n", "copies", "sequence", "offset"], dtype="int64")


def pack_documents(documents: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  The
    pieces of a sequence follow each other without gaps from offset 0.  A null or
    empty text is a document of one id.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "token-pieces")
    token_pieces(documents, vocabulary_file, capacity).write.parquet(folder)
    found = spark.read.parquet(folder)
    counts = {int(r["length"]): int(r["count"]) for r in found.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(plan_places(counts, capacity))

    # Pieces of one length can be a large share of all: they are ranked in parts,
    # and each part starts after the pieces of those before it.
    parted = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (parted.withColumn("within", F.row_number().over(within) - 1).join(starts, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("within") + F.col("before")).alias("rank")))

    def settle(frames):
        table = places.value.sort_values(["length", "rank"])
        key = table["length"].to_numpy() * (1 << 48) + table["rank"].to_numpy()
        for frame in frames:
            at = np.searchsorted(key, frame["length"].to_numpy() * (1 << 48) + frame["rank"].to_numpy(), "right") - 1
            own = table.iloc[at]
            nth = frame["rank"].to_numpy() - own["rank"].to_numpy()
            copies = own["copies"].to_numpy()
            frame["sequence_id"] = own["sequence"].to_numpy() + nth // copies
            frame["offset"] = own["offset"].to_numpy() + nth % copies * frame["length"].to_numpy()
            yield frame.drop(columns="rank")

    doc_type = found.schema["doc_id"].dataType.simpleString()
    return ranked.mapInPandas(settle, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
