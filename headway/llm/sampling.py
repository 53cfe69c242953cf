"""Bounded samples of labelled documents, for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.session import fresh_folder

#: Parts that a sample is written in, each read by a task of its own.
SAMPLE_PARTS = 16


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int, chars: int) -> DataFrame:
    """Up to ``size`` documents with their label (doc_id, text, label), whole texts of ``chars`` characters together.

    ``labels`` (doc_id, label) is sampled first, in the order of a hash of the ids, so
    the texts are only filtered where they lie.  Null labels and texts don't count.
    """
    drawn = (labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    folder, order = fresh_folder(documents.sparkSession, "labelled-texts"), [F.xxhash64("doc_id"), F.col("doc_id")]
    (documents.select("doc_id", "text").where(F.col("text").isNotNull())
     .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
     .withColumn("chars", F.sum(F.length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
     .where(F.col("chars") <= chars).drop("chars").repartition(SAMPLE_PARTS).write.parquet(folder))
    return documents.sparkSession.read.parquet(folder)
