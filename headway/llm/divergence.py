"""How far the sources of a language differ in the words they use, in exact arithmetic.

A word is a stretch of letters, A to Z in lower case, and counts where at least
``least_documents`` documents of the language hold it.  A group's share of a word, in
billionths, is ``1 + floor(10^9 * (count + 1) / (N + V))`` for its N words of V kinds.  Two
shares p and q differ by ``floor((p - q)^2 / q)``.

Tasks count the words of a few megabytes of text at a time, and Spark adds these counts up
word by word, so no vocabulary has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.session import fresh_folder

#: Text whose words a task counts at a time; this takes some ten times as much memory.
PART_BYTES = 1 << 24
#: Letters in lower case, bytes beyond ASCII as they are, all else as a space.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_GROUP = ["lang", "source"]


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value, rank.

    Part ``pair`` has the difference from every other source, summed over all words; part
    ``term`` the ``top_terms`` words that a source uses more than its language does.  Null text,
    lang and source count as empty; repeated rows count each time; a source without words
    differs like any other.  No documents give no rows.
    """
    counts, groups = _counted(documents, least_documents)
    rows = _pairs(counts, groups).unionByName(_terms(counts, groups, top_terms))
    return rows.select(*_GROUP, "part", "item", "value", "rank")


def word_counts(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """Occurrences of every kept word in each group: lang, source, word (its number), term, n.

    ``whole`` has the word's occurrences in its language; ``is_first`` marks one row of each word.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    # All counts of a word meet in one task, which then needs no further shuffle to compare its sources.
    found = (texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long").repartition("term", "lang")
             .groupBy("term", *_GROUP).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .withColumn("row", F.monotonically_increasing_id()))
    word = Window.partitionBy("term", "lang")
    kept = (found.select("*", F.sum("n").over(word).alias("whole"), F.sum("documents").over(word).alias("held"), F.min("row").over(word).alias("word"))
            .where(F.col("held") >= least_documents).select(*_GROUP, "word", "term", "n", "whole", (F.col("row") == F.col("word")).alias("is_first")))
    folder = fresh_folder(documents.sparkSession, "word-counts")
    kept.write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and word: its occurrences and the documents that hold it, for ``PART_BYTES`` of text after another."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
            yield _part_counts(batch.slice(start, end - start))
            start = end


def _part_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(_letters(part.column("text")))
    terms = words.flatten().dictionary_encode()
    langs, sources = (part.column(c).dictionary_encode() for c in _GROUP)
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    # Documents are numbered group by group, so that sorting brings the occurrences of a word in a document, and in a group, together.
    order = np.argsort(group, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    seen = terms.indices.to_numpy() * np.int64(len(order)) + number[pc.list_parent_indices(words).to_numpy()]
    seen.sort()
    held = np.flatnonzero(np.diff(seen, prepend=-1))
    term, document = np.divmod(seen[held], len(order))
    group = group[order][document]
    first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
    lang, source = np.divmod(group[first], len(sources.dictionary))
    found = pa.record_batch(
        [langs.dictionary.take(pa.array(lang)).cast(pa.string()), sources.dictionary.take(pa.array(source)).cast(pa.string()),
         terms.dictionary.take(pa.array(term[first])).cast(pa.string()),
         pa.array(np.diff(held[first], append=len(seen))), pa.array(np.diff(first, append=len(held)))], [*_GROUP, "term", "n", "documents"])
    return found.filter(pc.not_equal(found.column("term"), ""))


def _letters(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with spaces for all but letters; every byte keeps its place."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = data[int(offsets[0]):int(offsets[-1])].to_pybytes().translate(_LETTERS) if data else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters))


def _share(n: str, group: str) -> Column:
    among = f"({group}.total + {group}.kinds)"
    return F.expr(f"1 + if({n} < 9000000000, 1000000000 * ({n} + 1) div {among}, (CAST(1000000000 AS DECIMAL(10)) * ({n} + 1)) div {among})")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _counted(documents: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Every word's count and share in its group, and every group with its total, kinds and the share of a word it lacks."""
    folder, spark = fresh_folder(documents.sparkSession, "source-shares"), documents.sparkSession
    counts = word_counts(documents, least_documents)
    kinds = counts.groupBy("lang").agg(F.count_if("is_first").alias("kinds"))
    seen = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _GROUP]).distinct()
    totals = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = seen.join(totals, _GROUP, "left").join(kinds, "lang", "left").fillna(0, ["total", "kinds"]).alias("g")
    # A language without words has no shares; 1 keeps the division defined, and the sum over no words is 0.
    groups.withColumn("rest", F.when(F.col("kinds") > 0, _share("0", "g")).otherwise(1)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    counts.join(groups.alias("g"), _GROUP).withColumn("p", _share("n", "g")).select(*_GROUP, "word", "term", "whole", "p", "rest").write.parquet(f"{folder}/shares")
    return spark.read.parquet(f"{folder}/shares"), groups


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed differences of all pairs of sources, from the words that occur.

    A word that neither has differs by the same amount, so all words are first taken to be
    such; then what the words of one source, of the other and of both change is added.
    """
    one, other = groups.alias("a"), groups.alias("b")
    pair = [F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item")]
    apart = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))
    alike = counts.groupBy(*_GROUP, "p", "rest").agg(F.count("*").alias("terms"))
    nothing = _gap("a.rest", "b.rest")
    # Each two sources with a word in common meet once; the sum is taken both ways.
    common = counts.select(*_GROUP, "word", "p", "rest")
    met = common.alias("a").join(common.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.source") < F.col("b.source"))).groupBy(*pair).agg(
        *[F.sum(_gap(f"{x}.p", f"{y}.p") - _gap(f"{x}.p", f"{y}.rest") - _gap(f"{x}.rest", f"{y}.p") + _gap(f"{x}.rest", f"{y}.rest")).alias(x)
          for x, y in ("ab", "ba")])
    sums = [
        one.join(other, apart).select(*pair, (nothing * F.col("a.kinds")).alias("value")),
        alike.alias("a").join(other, apart).select(*pair, ((_gap("a.p", "b.rest") - nothing) * F.col("a.terms")).alias("value")),
        one.join(alike.alias("b"), apart).select(*pair, ((_gap("a.rest", "b.p") - nothing) * F.col("b.terms")).alias("value")),
        met.select("lang", F.inline(F.array(F.struct("source", "item", F.col("a").alias("value")),
                                            F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("b").alias("value"))))),
    ]
    summed = sums[0].unionByName(sums[1]).unionByName(sums[2]).unionByName(sums[3]).groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("part", F.lit("pair")).withColumn("rank", _rank())


def _terms(counts: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """The words that a source uses more than its language does, the most telling first."""
    usual = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kinds").alias("kinds")).alias("l")
    more = counts.join(usual, "lang").withColumn("q", _share("whole", "l")).where("p > q").select(
        *_GROUP, F.col("term").alias("item"), _gap("p", "q").alias("value"))
    return more.withColumn("part", F.lit("term")).withColumn("rank", _rank()).where(F.col("rank") <= top_terms)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
