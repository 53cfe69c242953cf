"""The operators of this package applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Vocabulary files
are looked up in the folder that ``TOKENIZER_DIR`` names.  Jobs that learn from
labels keep a share of the documents, drawn by the checksum of their ids, apart:
``held_out`` tells which, so that their results show how well the model does.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.contamination import find_benchmark_items
from headway.llm.divergence import source_divergence
from headway.llm.language import identify_language, learn_dictionaries
from headway.llm.neighbours import nearest_neighbours
from headway.llm.packing import pack_documents
from headway.llm.quality import learn_quality, score_quality
from headway.llm.similar import similar_documents
from headway.llm.tokens import token_counts
from headway.llm.toxicity import learn_toxicity, score_toxicity
from headway.llm.url_filters import ALLOW, BLOCK, RULES, judge_addresses
from headway.llm.warc import archive_pages
from headway.sources.tables import read_table

#: Hosts and starts of paths that are allowed or blocked whatever their pages hold.
LISTED_ADDRESSES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archive record describes it."""
    return archive_pages(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", 4, 2)
    dictionaries = learn_dictionaries(documents.where(~apart))
    found = identify_language(documents, dictionaries)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of two thirds of them."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    apart = held_out("doc_id", 3, 1)
    model = learn_toxicity(documents, labels.where(~apart).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(documents, model).select("doc_id", apart.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, learned from the labels of four fifths of them."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    apart = held_out("doc_id", 5, 0)
    model = learn_quality(documents, labels.where(~apart).select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select("doc_id", apart.alias("held_out"), "score", "predicted")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return token_counts(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: 90 % of three-word shingles in common."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each one apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow and which to block, by their addresses."""
    return judge_addresses(read_table(spark, tables_dir, "pages"), spark.createDataFrame(LISTED_ADDRESSES, RULES))
