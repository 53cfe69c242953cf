"""Reports over raw inputs: topic messages, landed payloads, feed responses, file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.stamps import utc_iso_text
from headway.operators import feed, layers, messages, records
from headway.session import fresh_folder
from headway.sources.tables import read_table


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, reason and decoded text of every delivered message."""
    return messages.decode_messages(read_table(spark, tables_dir, "topic_messages"))


def drop_null_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that carry something (malformed ones included)."""
    return messages.drop_null_messages(read_table(spark, tables_dir, "topic_messages"))


def consumer_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, skipped and rejected deliveries."""
    return messages.run_counts(messages.classify_messages(read_table(spark, tables_dir, "topic_messages")))


def message_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five accepted object messages with line and station."""
    return messages.message_preview(read_table(spark, tables_dir, "topic_messages"))


def landing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage file names, with the message time standing in for the landing time."""
    return messages.landing_names(read_table(spark, tables_dir, "topic_messages"))


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, size and first keys of every landed payload."""
    return records.payload_profile(read_table(spark, tables_dir, "bronze_files"))


def payload_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads per kind."""
    return records.payload_kind_counts(read_table(spark, tables_dir, "bronze_files"))


def validate_bronze_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait-field status of every landed record; mistyped and unparsable rows go to a quarantine table.

    The outcomes are written first, so the quarantine and the returned validation
    share one parse of the payloads.
    """
    folder = fresh_folder(spark, "record-validation")
    parsed = records.curate_with_outcome(read_table(spark, tables_dir, "bronze_files"))
    parsed.select("record_name", "element", "status", "raw").write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    records.quarantine_of(outcomes).write.parquet(f"{folder}/quarantine")
    return outcomes.select("record_name", "element", "status")


def json_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records under a fixed schema."""
    return records.json_record_scan(read_table(spark, tables_dir, "bronze_files"))


def split_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable and rejected feed responses; the rejected ones, with their body, go to a side table."""
    responses = read_table(spark, tables_dir, "feed_responses")
    feed.rejected_responses(responses).write.mode("overwrite").parquet(
        f"{fresh_folder(spark, 'rejected-responses')}/responses")
    return feed.split_responses(responses)


def explode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of usable responses with their positions."""
    return feed.explode_feed(read_table(spark, tables_dir, "feed_responses"))


def stamp_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped feed records."""
    return feed.stamp_records(read_table(spark, tables_dir, "feed_responses"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped feed records as UTF-8 JSON message values."""
    return feed.encode_messages(feed.stamp_records(read_table(spark, tables_dir, "feed_responses")))


def producer_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and failed counts per response."""
    return feed.producer_run_counts(read_table(spark, tables_dir, "feed_responses"))


def utc_stamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's fetch time as UTC stamp text."""
    responses = read_table(spark, tables_dir, "feed_responses")
    return responses.select("response_id", utc_iso_text(F.col("fetched_at")).alias("ingested_at"))


def list_layer_files(spark: SparkSession, tables_dir: str, layer: str = "bronze",
                     root: str = layers.DEFAULT_ROOT, pattern: str = "*") -> DataFrame:
    """Files of one storage layer (bronze by default)."""
    return layers.list_layer_files(read_table(spark, tables_dir, "layer_files"), layer, root, pattern)


def layer_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, file count and size of the bronze and gold layers."""
    return layers.layer_inventory(read_table(spark, tables_dir, "layer_files"))


def export_keys(spark: SparkSession, tables_dir: str, export_date=None) -> DataFrame:
    """Object keys of the files to export, for today (UTC) by default."""
    return layers.export_keys(read_table(spark, tables_dir, "layer_files"), export_date)


def curation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What curating bronze sets aside: mistyped records and unparsable payloads, with reasons."""
    outcomes = records.curate_with_outcome(read_table(spark, tables_dir, "bronze_files"))
    return records.quarantine_of(outcomes)


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed responses that cannot be ingested, with the reason and the raw body."""
    return feed.rejected_responses(read_table(spark, tables_dir, "feed_responses")).select(
        "response_id", "url", "fetched_at", "http_status", "reason", "body")


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: polls, usable responses, rejections by reason, records sent and failed."""
    return feed.feed_health(read_table(spark, tables_dir, "feed_responses"))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages delivered more than once, with their delivery count."""
    return messages.duplicate_deliveries(read_table(spark, tables_dir, "topic_messages"))
