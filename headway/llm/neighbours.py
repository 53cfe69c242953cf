"""Nearest neighbours by inner product, through randomly rotated one-bit codes.

A rotated unit vector is kept as the signs of its components, packed into bits,
with two scalars: the vector's length, and the inner product of the unit vector
with its own signs.  They give an unbiased estimate of the inner product with any
query, and a bound on its error.  All vectors that may belong to a query's nearest
by that bound are measured exactly.

Vectors and queries meet in blocks, so each task holds one block of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
#: Standard errors that the bound allows for.
ERROR_WIDTH = 3.0

_BLOCK = "block int, n int, ids binary, vectors binary, codes binary, lengths binary, factors binary"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def usable(vector: Column, size: int) -> Column:
    """Vectors of the common size, without null or non-finite components, and not all zero."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fit & F.exists(vector, lambda x: x != 0), F.lit(False))


def encode_block(ids: np.ndarray, vectors: np.ndarray, copies: int) -> dict[str, object]:
    """One block as packed columns.  Of equal vectors, the ``copies`` smallest ids suffice."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    new = np.ones(len(ids), bool)
    new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    kept = np.arange(len(ids)) - starts[np.cumsum(new) - 1] < copies
    ids, vectors = ids[kept], np.ascontiguousarray(vectors[kept])
    turned = vectors.astype(np.float64) @ rotation(vectors.shape[1]).astype(np.float64)
    lengths = np.linalg.norm(turned, axis=1)
    factors = np.abs(turned).sum(axis=1) / lengths / np.sqrt(vectors.shape[1])
    return {"n": len(ids), "ids": ids.astype("<i8").tobytes(), "vectors": vectors.tobytes(),
            "codes": np.packbits(turned > 0, axis=1).tobytes(), "lengths": lengths.astype("<f4").tobytes(),
            "factors": factors.astype("<f4").tobytes()}


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, block: dict[str, object], k: int):
    """Yield (query id, ids, scores) of each query's nearest in one encoded block."""
    size = queries.shape[1]
    ids = np.frombuffer(block["ids"], "<i8")
    vectors = np.frombuffer(block["vectors"], "<f8").reshape(-1, size)
    lengths, factors = np.frombuffer(block["lengths"], "<f4"), np.frombuffer(block["factors"], "<f4")
    bits = np.unpackbits(np.frombuffer(block["codes"], np.uint8).reshape(len(ids), -1), axis=1, count=size)
    signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    turned = queries.astype(np.float32) @ rotation(size)
    estimates = (turned @ signs.T) * (lengths / factors)
    spread = lengths * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(size - 1, 1)) * ERROR_WIDTH
    for query_id, query, estimate in zip(query_ids, queries, estimates, strict=True):
        bound = spread * np.float32(np.linalg.norm(query)) + np.float32(1e-5) * lengths
        own = ids == query_id
        low = np.where(own, -np.inf, estimate - bound)
        least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        chosen = np.flatnonzero((estimate + bound >= least) & ~own)
        scores = (vectors[chosen] * query).sum(axis=1)
        order = np.lexsort((ids[chosen], -scores))[:k]
        yield query_id, ids[chosen][order], scores[order]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    Takes vec_id and embedding; ``is_query`` marks the queries, which are compared
    with every row but their own.  Returns query_id, rank (from 1), vec_id and score
    (the inner product of the original vectors in double precision), ties to the
    smaller vec_id.  Null or zero vectors, those with null or non-finite components,
    and those whose size isn't the most common one take no part.
    """
    spark = vectors.sparkSession
    asks = F.coalesce(is_query, F.lit(False))
    sizes = (vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size"))
             .agg(F.count("*").alias("count"), F.count_if(asks).alias("queries")))
    common = sizes.orderBy(F.desc("count"), "size").first()
    answer = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    blocks = -(-common["count"] // BLOCK_VECTORS)
    query_blocks = max(1, -(-common["queries"] // BLOCK_QUERIES))
    rows = vectors.where(usable(F.col("embedding"), size)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        asks.alias("asks"))

    def matrix(column: pd.Series) -> np.ndarray:
        return np.stack(column.to_numpy()).astype(np.float64)

    def encode(key, frame: pd.DataFrame) -> pd.DataFrame:
        made = encode_block(frame["vec_id"].to_numpy(), matrix(frame["embedding"]), k + 1)
        return pd.DataFrame([{"block": key[0]} | made])

    def pack(key, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"query_block": key[0], "query_ids": frame["vec_id"].to_numpy("<i8").tobytes(),
                              "queries": matrix(frame["embedding"]).tobytes()}])

    def of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    coded = rows.groupBy(of(blocks).alias("block")).applyInPandas(encode, _BLOCK)
    asked = (rows.where("asks").groupBy(of(query_blocks).alias("query_block"))
             .applyInPandas(pack, "query_block int, query_ids binary, queries binary")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(frames):
        for frame in frames:
            for row in frame.to_dict("records"):
                found = list(nearest_in_block(np.frombuffer(row["query_ids"], "<i8"),
                                              np.frombuffer(row["queries"], "<f8").reshape(-1, size), row, k))
                yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                    "vec_id": np.concatenate([f[1] for f in found]),
                                    "score": np.concatenate([f[2] for f in found])})

    pairs = asked.join(coded, "block").repartition(int(blocks * query_blocks), "block", "query_block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, answer).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
