"""Find documents that share most of their word shingles, by a grouped prefix join.

A document's shingles are ordered from the rarest in the corpus to the most common.  Two
sets that are similar enough must share one of their first shingles, the prefix; and
as most shingles occur in one document only, few documents have a prefix to share.

1. All shingles are counted, and those of one document only are set aside.
2. Documents with the same number of shingles and the same prefix form one group.
3. Groups that share a shingle of their prefixes are brought together.
4. Their members are expanded, without those whose sets are equal, and verified in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.shingles import mix, shingles
from headway.session import fresh_folder

#: Bytes of text whose shingles are counted in one task, on average.
SLICE_BYTES = 1 << 24
#: Shingles that a task gathers before it deals them out to the slices.
DEALT_SHINGLES = 1 << 20
#: Documents and shared shingles verified in one block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 19


def set_fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, the number of its shingles and a fingerprint of their set."""
    def read(batches):
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([mix(s).sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "whole"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, whole long")


def shared_shingles(documents: DataFrame, words: int) -> DataFrame:
    """The shingles that several documents have: doc_id, shingle and the number of documents.

    The range of hashes is cut into slices, and each slice is counted on its own.  A
    shingle travels as the first 40 bits of its hash.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // SLICE_BYTES + 1
    width = np.uint64((1 << 64) // slices + 1 if slices > 1 else (1 << 64) - 1)

    def deal(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(sets)
        order = np.argsort(found)
        owners = np.repeat(np.arange(len(sets), dtype="<u4"), [len(s) for s in sets])[order]
        found = found[order]
        ends = np.searchsorted(found // width, np.arange(slices, dtype=np.uint64), "right")
        short = found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]
        own = np.array(ids, "<i8")
        rows = [(n, *np.unique(owners[a:b], return_inverse=True), short[a:b].tobytes())
                for n, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends, strict=True)) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([own[r[1]].tobytes() for r in rows], pa.binary()),
             pa.array([r[2].astype("<u2" if len(own) < 1 << 16 else "<u4").tobytes() for r in rows], pa.binary()),
             pa.array([r[3] for r in rows], pa.binary())], ["slice", "ids", "owners", "found"])

    def read(batches):
        ids, sets, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                sets.append(shingles(text.as_py(), words))
                n += len(sets[-1])
                if n >= DEALT_SHINGLES:
                    yield deal(ids, sets)
                    ids, sets, n = [], [], 0
        if n:
            yield deal(ids, sets)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        ends = np.cumsum(frame["found"].map(len).to_numpy() // 5)
        ids, found = np.empty(ends[-1], np.int64), np.zeros(ends[-1], np.int64)
        for end, own, owners, short in zip(ends, frame["ids"], frame["owners"], frame["found"], strict=True):
            part = slice(end - len(short) // 5, end)
            found[part].view(np.uint8).reshape(-1, 8)[:, :5] = np.frombuffer(short, np.uint8).reshape(-1, 5)
            ids[part] = np.frombuffer(own, "<i8")[np.frombuffer(owners, f"<u{5 * len(owners) // len(short)}")]
        order = np.argsort(found)
        found = found[order]
        ids = ids[order]
        del order
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        times = np.diff(np.r_[starts, len(found)])
        n = np.repeat(times, times)
        return pd.DataFrame({"doc_id": ids[n > 1], "shingle": found[n > 1], "n": n[n > 1]})

    dealt = documents.select("doc_id", "text").mapInArrow(read, "slice int, ids binary, owners binary, found binary")
    return dealt.groupBy("slice").applyInPandas(count, "doc_id long, shingle long, n long")


def linked_documents(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Compare all sets and join each document to the smallest one that it reaches by links.

    ``sets`` may leave out what no other document has; ``sizes`` are those of the whole sets.
    """
    order = np.argsort(ids)
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max()) + 1, 4096):
        near = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[near], column[near] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    reach, before = np.arange(len(ids)), None
    while before is None or (reach != before).any():
        before, reach = reach, np.where(linked, reach, len(ids)).min(axis=1)
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(reach) if i != r]


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` percent of their union.

    Takes doc_id (a whole number, unique) and text.  Returns, per document, doc_id,
    n_shingles and component_id, the smallest doc_id that it reaches by links.  A text with
    fewer than ``words`` words has one shingle, its whole sequence; a null text or one
    without words has none and is linked with nothing.  A document without an id has the
    component_id of those with the same shingles, or null.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "shingle-sets")
    set_fingerprints(documents, words).write.parquet(folder)
    found = spark.read.parquet(folder)

    # Equal sets are represented by their smallest document.
    equal = ["n_shingles", "whole"]
    classes = found.where("n_shingles > 0").groupBy(equal).agg(F.min("doc_id").alias("doc_id"))
    shared = shared_shingles(documents.where("doc_id IS NOT NULL"), words).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # The prefix begins with the shingles that no other document has.
    least = F.floor((F.col("n_shingles") * percent + 99) / 100)
    left = (F.col("n_shingles") - least + 1 - (F.col("n_shingles") - F.size("shared"))).cast("int")
    folder = fresh_folder(spark, "shingle-prefixes")
    (classes.join(shared, "doc_id").withColumn("left", left).where("left > 0")
     .select("doc_id", "n_shingles", F.transform(F.slice("shared", F.lit(1), F.col("left")), lambda s: s["shingle"]).alias("prefix"),
             F.transform("shared", lambda s: s["shingle"]).alias("shared")).write.parquet(folder))
    open_sets = spark.read.parquet(folder)

    start = F.xxhash64("prefix").alias("start")
    groups = open_sets.groupBy("n_shingles", start).agg(F.min("doc_id").alias("leader"), F.first("prefix").alias("prefix"))
    firsts = groups.select("leader", F.explode("prefix").alias("shingle"))
    hubs = firsts.groupBy("shingle").agg(F.min("leader").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = firsts.join(hubs, "shingle").where("leader != hub").select(F.col("leader").alias("a"), F.col("hub").alias("b"))
    met = connected_components(near)

    members = (open_sets.select("doc_id", "n_shingles", start, F.size("shared").alias("n"))
               .join(groups.select("n_shingles", "start", "leader"), ["n_shingles", "start"]))
    members = (members.join(met, members["leader"] == met["node"], "left")
               .select("doc_id", "n", F.coalesce("component", "leader").alias("cluster")).checkpoint())
    clusters = members.groupBy("cluster").agg(F.count("*").alias("documents"), F.sum("n").alias("total")).where("documents > 1")
    size = clusters.agg(F.sum("total")).first()[0] or 0
    blocks = F.ceil(F.greatest(F.col("documents") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    placed = (members.join(clusters.select("cluster", blocks.alias("blocks")), "cluster")
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).drop("n"))
    # Every two blocks of a cluster meet once; clusters of one block share a bin with others.
    many = F.col("blocks") > 1
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own"))
    alone = -1 - F.pmod(F.xxhash64("cluster"), F.lit(size // BLOCK_SHINGLES + 1))
    dealt = (open_sets.join(placed, "doc_id").withColumn("other", F.explode(F.when(many, others).otherwise(F.array(F.lit(0)))))
             .select("doc_id", "n_shingles", "shared", "cluster", F.when(many, F.col("cluster")).otherwise(alone).alias("bin"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, own in frame.groupby("cluster"):
            links += linked_documents(own["doc_id"].to_numpy(), own["n_shingles"].to_numpy(), own["shared"].tolist(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = connected_components(dealt.groupBy("bin", "low", "high").applyInPandas(verify, "a long, b long"))
    reached = (classes.join(links, classes["doc_id"] == links["node"], "left")
               .select(*equal, F.coalesce("component", "doc_id").alias("component_id")))
    return found.join(reached, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
