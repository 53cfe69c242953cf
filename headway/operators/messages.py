"""Operators on raw topic messages: classify, decode, split and count them.

A message value is *skipped* when it carries nothing (null, zero bytes, or the
JSON literal null), *rejected* when it cannot become a record (invalid UTF-8,
invalid JSON, or JSON that is neither an object nor an array of objects), and
*accepted* otherwise.  Skipped messages are not errors; rejected ones go to a
quarantine table and count against a run's error budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import jsonvalues as J
from headway.functions import stamps
from headway.operators import records
from headway.operators.rows import select_where

def classify_messages(messages: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Add ``status``, ``reason`` and ``payload`` (the value as text when accepted).

    All other columns are kept.  The value is parsed at most once per row; with
    ``keep_parsed`` the parsed variant ``_parsed`` and the first non-blank
    character ``_lead`` stay, so curation can reuse them.
    """
    text = F.col("value").cast("string")
    staged = messages.withColumn("_text", text).withColumn(
        "_parsed", J.parse_when_utf8(F.col("value"), F.col("_text"))).withColumn(
        "_lead", J.json_lead(F.col("_text")))
    reason = J.message_reason(F.col("value"), F.col("_text"), F.col("_parsed"), F.col("_lead"))
    classified = staged.withColumn("reason", reason).withColumn("status", J.message_status(F.col("reason")))
    classified = classified.withColumn("payload", F.when(F.col("status") == J.ACCEPTED, F.col("_text")))
    return classified.drop("_text") if keep_parsed else classified.drop("_text", "_parsed", "_lead")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per delivery: partition, offset, status, reason and decoded payload."""
    return classify_messages(messages).select("partition", "offset", "status", "reason", "payload")


def carries_nothing(value: Column) -> Column:
    """Null, zero bytes, or the JSON literal null: a message to skip.  No parse needed."""
    return (value.isNull() | (F.octet_length(value) == 0)
            | F.coalesce(J.is_json_null_text(value.cast("string")), F.lit(False)))


def drop_null_messages(messages: DataFrame) -> DataFrame:
    """Drop null, empty and JSON-null values; malformed values stay for later rejection."""
    return messages.filter(~carries_nothing(F.col("value")))


def accepted_messages(classified: DataFrame) -> DataFrame:
    """The accepted deliveries of a classified frame."""
    return select_where(classified, F.col("status") == J.ACCEPTED)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The quarantine rows: partition, offset, reason and the original bytes."""
    return select_where(classified, F.col("status") == J.REJECTED, ["partition", "offset", "reason", "value"])


def run_counts(classified: DataFrame) -> DataFrame:
    """One row of accepted, skipped and rejected deliveries; zeros for no input."""
    def count_of(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, 1).otherwise(0)), F.lit(0)).cast("bigint")
    return classified.agg(count_of(J.ACCEPTED).alias("accepted"),
                          count_of(J.SKIPPED).alias("skipped"),
                          count_of(J.REJECTED).alias("rejected"))


def message_preview(messages: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` accepted object messages by partition and offset, with
    their line and station, or 'N/A' where the field is absent or null.

    Reuses the classification's parse; the ordering is a top-``n`` per
    partition followed by a merge, never a global sort.
    """
    classified = classify_messages(messages, keep_parsed=True)
    v = F.col("_parsed")
    fields = classified.select(
        "partition", "offset", "status", "_lead",
        F.coalesce(J.field_text(v, "lineName"), F.lit("N/A")).alias("line_name"),
        F.coalesce(J.field_text(v, "stationName"), F.lit("N/A")).alias("station"))
    objects = select_where(fields, (F.col("status") == J.ACCEPTED) & (F.col("_lead") == "{"),
                           ["partition", "offset", "line_name", "station"])
    return objects.orderBy("partition", "offset").limit(n)


def landing_names(messages: DataFrame, landed_at: str = "timestamp") -> DataFrame:
    """Each message's lineage file name from its landing time, partition and offset."""
    return messages.select(
        "partition", "offset", F.col(landed_at).alias("timestamp"),
        stamps.record_name(F.col(landed_at), F.col("partition"), F.col("offset")).alias("record_name"))


def bronze_rows(accepted: DataFrame, landed_at) -> DataFrame:
    """Bronze rows of accepted messages landed at ``landed_at`` (a column)."""
    return accepted.select(
        F.col("payload"), "partition", "offset", landed_at.alias("landed_at")).withColumn(
        "record_name", stamps.record_name(F.col("landed_at"), F.col("partition"), F.col("offset")))


def curate_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"), with_skipped: bool = False) -> DataFrame:
    """Gold outcomes straight from topic messages, parsing each value once.

    A rejected message gives one row whose status is its reason; an accepted one
    gives its records, as the curation of a landed payload would.  Skipped messages give nothing, or
    ``with_skipped`` a row like a rejected one.  Each delivery counts, duplicates included.
    """
    considered = messages if with_skipped else messages.filter(~carries_nothing(F.col("value")))
    classified = classify_messages(considered, keep_parsed=True)
    staged = classified.select(
        *keep, F.col("reason").alias("_message_reason"),
        F.when(F.col("reason") == "bad_utf8", F.base64("value"))
         .otherwise(F.col("value").cast("string")).alias("_payload"),
        F.col("_parsed").alias("_v"), "_lead")
    return records.curate_staged(staged, keep, message_reason="_message_reason")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: topic, partition, offset and how many times.

    An at-least-once audit of the topic.  The count is an aggregate on
    (topic, partition, offset), a key that holds a handful of rows at most, combined on
    the map side before the shuffle.
    """
    return (messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("deliveries"))
            .filter(F.col("deliveries") > 1))
