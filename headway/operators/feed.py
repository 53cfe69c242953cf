"""Operators on polled feed responses: check, unnest, stamp and encode.

A response is usable when it came back with HTTP 200 and its body is a JSON
array.  Each object element becomes one record stamped with ``ingested_at`` (the
response's fetch time as UTC text) and ``batch_index`` (the element's position);
other elements are failures.  A response with no object element, or with more
than ``max_failed`` failures, is aborted and publishes nothing.

All per-response counts are computed row by row from the parsed body, so these
operators never shuffle; a large body stays within one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import jsonvalues as J
from headway.functions import stamps
from headway.operators.rows import select_where

# Fields the producer sets on every record, replacing any of the same name.
STAMP_FIELDS = ("ingested_at", "batch_index")
# A response with more failed elements than this publishes nothing.
MAX_FAILED_ELEMENTS = 10


def _parsed(responses: DataFrame) -> DataFrame:
    body = F.col("body")
    return responses.withColumn("_v", J.parse_json_text(body)).withColumn("_lead", J.json_lead(body))


def _rejection(http_status, body, parsed, lead) -> F.Column:
    return (F.when(http_status.isNull() | body.isNull(), F.lit("no_response"))
            .when(http_status != 200, F.lit("http_error"))
            .when(parsed.isNull() | (lead != "["), F.lit("not_array")))


def split_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``usable`` and the ``reason`` it is rejected (null if usable)."""
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    return p.select("response_id", reason.isNull().alias("usable"), reason.alias("reason"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The side table of unusable responses: their columns plus the reason."""
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    staged = p.withColumn("reason", reason)
    return select_where(staged, F.col("reason").isNotNull(), [*responses.columns, "reason"])


def _usable_elements(responses: DataFrame) -> DataFrame:
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    staged = p.withColumn("_elements", F.try_variant_get(F.col("_v"), "$", "array<variant>"))
    return select_where(staged, reason.isNull(), [*responses.columns, "_elements"])


def explode_feed(responses: DataFrame) -> DataFrame:
    """One row per element of each usable body: position, JSON text and whether it is an object."""
    usable = _usable_elements(responses)
    exploded = usable.select("response_id", F.posexplode("_elements").alias("batch_index", "_e"))
    element = F.to_json(F.col("_e"))
    return exploded.select("response_id", "batch_index", element.alias("element"),
                           element.startswith("{").alias("is_record"))


def sending_responses(responses: DataFrame, max_failed: int = MAX_FAILED_ELEMENTS) -> DataFrame:
    """Usable responses that publish: at least one object element and at most
    ``max_failed`` other elements.  Keeps ``_elements``, the parsed array."""
    usable = _usable_elements(responses)
    objects = F.size(F.filter(F.col("_elements"), J.is_object_variant))
    failed = F.size("_elements") - objects
    return select_where(usable, (objects > 0) & (failed <= max_failed), usable.columns)


def producer_run_counts(responses: DataFrame, max_failed: int = MAX_FAILED_ELEMENTS) -> DataFrame:
    """Per response: outcome ('sent', 'aborted' or 'rejected'), records sent and elements failed."""
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    elements = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    objects = F.size(F.filter(elements, J.is_object_variant)).cast("bigint")
    failed = (F.size(elements) - objects).cast("bigint")
    staged = p.select("response_id", reason.alias("_reason"),
                      F.when(reason.isNull(), objects).alias("_objects"),
                      F.when(reason.isNull(), failed).alias("_failed"))
    aborted = (F.col("_objects") == 0) | (F.col("_failed") > max_failed)
    outcome = (F.when(F.col("_reason").isNotNull(), F.lit("rejected"))
               .when(aborted, F.lit("aborted")).otherwise(F.lit("sent")))
    return staged.select(
        "response_id", outcome.alias("outcome"),
        F.when(outcome == "sent", F.col("_objects")).otherwise(F.lit(0)).cast("bigint").alias("sent"),
        F.when(F.col("_reason").isNull(), F.col("_failed")).otherwise(F.lit(0)).cast("bigint").alias("failed"))


def _stamped(record, fetched_at, position) -> F.Column:
    fields = F.try_variant_get(record, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: ~k.isin(*STAMP_FIELDS))
    stamp = F.create_map(F.lit("ingested_at"), stamps.utc_iso_text(fetched_at).cast("variant"),
                         F.lit("batch_index"), position.cast("variant"))
    return F.to_json(F.map_concat(kept, stamp))


def stamp_records(responses: DataFrame) -> DataFrame:
    """Each object element of each usable body, stamped, as JSON text.

    ``ingested_at`` is the response's fetch time in UTC with six fractional
    digits, ``batch_index`` the element's position; fields of the same name are
    replaced, every other field is kept, nulls and nested values included.
    """
    usable = _usable_elements(responses)
    exploded = usable.select("response_id", "fetched_at",
                             F.posexplode("_elements").alias("batch_index", "_e"))
    records = exploded.filter(J.is_object_variant(F.col("_e")))
    return records.select("response_id", "batch_index",
                          _stamped(F.col("_e"), F.col("fetched_at"), F.col("batch_index")).alias("record"))


def encode_messages(records: DataFrame) -> DataFrame:
    """Stamped JSON records as UTF-8 message values (null fields stay as JSON null)."""
    return records.select("response_id", "batch_index", F.col("record").cast("binary").alias("value"))


def ingest_feed(responses: DataFrame, max_failed: int = MAX_FAILED_ELEMENTS) -> DataFrame:
    """Stamped, encoded records of every response that publishes (outcome 'sent')."""
    counted = sending_responses(responses, max_failed)
    exploded = counted.select("response_id", "fetched_at",
                              F.posexplode("_elements").alias("batch_index", "_e"))
    records = exploded.filter(J.is_object_variant(F.col("_e")))
    return records.select(
        "response_id", "batch_index",
        _stamped(F.col("_e"), F.col("fetched_at"), F.col("batch_index")).cast("binary").alias("value"))


def identified_messages(responses: DataFrame, max_failed: int = MAX_FAILED_ELEMENTS) -> DataFrame:
    """The messages of :func:`ingest_feed` with an id that stays the same however often they are sent."""
    return ingest_feed(responses, max_failed).select(F.concat_ws("/", "response_id", "batch_index").alias("message_id"), "value")


def line_of(url) -> F.Column:
    """The line id in a feed address (the path segment after ``/Line/``), lower-cased."""
    return F.lower(F.regexp_extract(url, r"(?i)/line/([^/?#]+)", 1))


def lines_of(url) -> F.Column:
    """The line ids in a feed address, which may name several with commas between; one null if there is none."""
    named = F.array_distinct(F.filter(F.split(line_of(F.coalesce(url, F.lit(""))), ","), lambda line: line != ""))
    return F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(None).cast("string")))


def feed_outages(responses: DataFrame) -> DataFrame:
    """Unbroken runs of failed responses per line: line_id, response_id, started_at, ended_at, polls.

    A response fails if it can't be used.  ``ended_at`` is the time of the line's next usable response, null
    while there is none.  Bodies are judged where they lie; a line's polls, put in order, are small.
    """
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    polls = p.select("response_id", "fetched_at", reason.isNotNull().alias("failed"), F.explode(lines_of(F.col("url"))).alias("line_id"))
    # A usable response and the failed ones behind it share a number, so the next number's usable one ends the outage.
    # A frame that reaches from each poll to the last would cost the square of a line's polls.
    order = Window.partitionBy("line_id").orderBy("fetched_at", "response_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    when_failed = F.when(F.col("failed"), F.struct("fetched_at", "response_id"))
    runs = polls.withColumn("answers", F.count_if(~F.col("failed")).over(order)).groupBy("line_id", "answers").agg(
        F.min(when_failed).alias("first"), F.min(F.when(~F.col("failed"), F.col("fetched_at"))).alias("answered_at"),
        F.count_if("failed").alias("polls"))
    ended_at = F.lead("answered_at").over(Window.partitionBy("line_id").orderBy("answers"))
    return runs.withColumn("ended_at", ended_at).where("polls > 0").select(
        "line_id", "first.response_id", F.col("first.fetched_at").alias("started_at"), "ended_at", "polls")


def feed_health(responses: DataFrame, max_failed: int = MAX_FAILED_ELEMENTS) -> DataFrame:
    """Per line: polls, usable ones, each rejection reason, records sent and elements failed.

    Each response is parsed and classified once on its own row; one aggregate per
    line follows, combined on the map side, so a line polled far more often than
    the others costs no more than its share.
    """
    p = _parsed(responses)
    reason = _rejection(F.col("http_status"), F.col("body"), F.col("_v"), F.col("_lead"))
    elements = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    objects = F.size(F.filter(elements, J.is_object_variant))
    failed = F.size(elements) - objects
    staged = p.select(line_of(F.col("url")).alias("line_id"), reason.alias("reason"),
                      F.when(reason.isNull(), objects).alias("_objects"),
                      F.when(reason.isNull(), failed).alias("_failed"))
    sends = (F.col("_objects") > 0) & (F.col("_failed") <= max_failed)
    return staged.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.count_if(F.col("reason") == "http_error").alias("http_errors"),
        F.count_if(F.col("reason") == "no_response").alias("no_response"),
        F.count_if(F.col("reason") == "not_array").alias("not_array"),
        F.coalesce(F.sum(F.when(sends, F.col("_objects"))), F.lit(0)).cast("bigint").alias("records_sent"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("bigint").alias("elements_failed"))
