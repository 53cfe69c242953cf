"""Clean a corpus for training, stage by stage, and pack what is left into sequences.

Each stage takes ``(spark, docs, sf_dir)``, with the documents that the stage before
kept and the folder of the tables, and returns the documents that it keeps.  The last
one returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.contamination import find_benchmark_items
from headway.llm.jobs import vocabulary_file
from headway.llm.packing import pack_documents
from headway.llm.quality import learn_quality, score_quality
from headway.llm.similar import similar_documents
from headway.llm.toxicity import learn_toxicity, score_toxicity
from headway.session import fresh_folder
from headway.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the dropped ones.

    Their ids are stored first: Spark then knows how few they are, and needn't shuffle every
    text to compare ids, least of all while the texts are still being judged.
    """
    folder = fresh_folder(docs.sparkSession, "dropped-documents")
    dropped.select("doc_id").write.parquet(folder)
    return docs.join(docs.sparkSession.read.parquet(folder), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that are likely toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return without(docs, scored.where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of likely poor quality."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs, labels))
    return without(docs, scored.where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and once if its row is repeated."""
    copies = similar_documents(docs).where("doc_id != component_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
