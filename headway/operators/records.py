"""Operators that turn landed payload text into arrival records and gold rows.

A payload that is a JSON object is one record (element 0); a JSON array gives one
record per object element, keeping the element's position; anything else gives
none.  Field names match exactly, case included.  A record's wait
(``timeToStation``) is *valid* when it is a JSON integer, *missing* when absent
or null, and *mistyped* otherwise (a string such as "70", or a fraction).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions import jsonvalues as J
from headway.operators.rows import select_where

# Raw text fields of a prediction and the gold columns they become; the wait
# field becomes ``seconds``.
TEXT_FIELDS = (("id", "arrival_id"), ("lineName", "line_name"), ("stationName", "station"))
WAIT_FIELD = "timeToStation"

VALID, NO_SECONDS, MISTYPED, UNPARSABLE = "valid", "no_seconds", "mistyped", "unparsable"


def _staged(payloads: DataFrame, payload: str, keep: Sequence[str]) -> DataFrame:
    v = J.parse_json_text(F.col(payload))
    return payloads.select(*keep, F.col(payload).alias("_payload"), v.alias("_v"),
                           J.json_lead(F.col(payload)).alias("_lead"))


def _explode_records(staged: DataFrame, keep: Sequence[str]) -> DataFrame:
    exploded = staged.select(
        *keep, "_lead",
        F.posexplode(J.record_elements(F.col("_v"), F.col("_lead"))).alias("element", "record"))
    return exploded.filter((F.col("_lead") == "{") | J.is_object_variant(F.col("record"))).drop("_lead")


def payload_records(payloads: DataFrame, payload: str = "payload",
                    keep: Sequence[str] = ("record_name",)) -> DataFrame:
    """One row per record: the ``keep`` columns, ``element`` and ``record`` (a variant)."""
    return _explode_records(_staged(payloads, payload, keep), keep)


def wait_status(record) -> F.Column:
    t = J.field_type(record, WAIT_FIELD)
    return (F.when(t.isNull() | (t == "VOID"), F.lit(NO_SECONDS))
            .when(t == "BIGINT", F.lit(VALID))
            .otherwise(F.lit(MISTYPED)))


def gold_fields(record) -> list[F.Column]:
    """The four gold columns of a record variant."""
    return ([J.field_text(record, raw).alias(name) for raw, name in TEXT_FIELDS]
            + [J.integer_field(record, WAIT_FIELD).alias("seconds")])


def record_fields(records: DataFrame, keep: Sequence[str] = ("record_name",)) -> DataFrame:
    """Gold fields of each record plus its wait ``status``; keeps ``keep`` and ``element``."""
    rec = F.col("record")
    return records.select(*keep, "element", *gold_fields(rec), wait_status(rec).alias("status"))


def curate(records: DataFrame) -> DataFrame:
    """Gold rows of valid records: the four renamed fields; nothing deduplicated."""
    fields = record_fields(records, keep=())
    return select_where(fields, F.col("status") == VALID, ["arrival_id", "line_name", "station", "seconds"])


def curate_with_outcome(payloads: DataFrame, payload: str = "payload",
                        keep: Sequence[str] = ("record_name",)) -> DataFrame:
    """Every record with its gold fields and status, plus one row per payload
    that yields no record (status 'unparsable', element null).

    The ``raw`` column holds the text to quarantine: the record for a mistyped
    one, the whole payload for an unparsable one, null otherwise.  Rows are
    classified in one pass over the payloads, without a shuffle.
    """
    return curate_staged(_staged(payloads, payload, keep), keep)


def curate_staged(staged: DataFrame, keep: Sequence[str], message_reason: str | None = None) -> DataFrame:
    """:func:`curate_with_outcome` over already parsed payloads.

    ``staged`` has the ``keep`` columns, ``_payload`` (text), ``_v`` (its parsed
    variant) and ``_lead`` (first non-blank character).  When ``message_reason``
    names a column, rows where it is set are rejected messages: they keep that
    reason as their status and yield no record.
    """
    rejected_message = F.col(message_reason).isNotNull() if message_reason else F.lit(False)
    elements = J.record_elements(F.col("_v"), F.col("_lead"))
    n_records = (F.when(rejected_message | F.col("_v").isNull(), F.lit(0))
                 .when(F.col("_lead") == "{", F.lit(1))
                 .when(F.col("_lead") == "[",
                       F.coalesce(F.size(F.filter(elements, J.is_object_variant)), F.lit(0)))
                 .otherwise(F.lit(0)))
    extra = [message_reason] if message_reason else []
    staged = staged.withColumn("_n", n_records)
    # Payloads with records explode to one row per record; the others keep one
    # row, with a null element, so that they can be quarantined.
    rows = staged.select(
        *keep, *extra, "_payload", "_lead", "_n",
        F.posexplode_outer(F.when(F.col("_n") > 0, elements)).alias("element", "record"))
    rows = rows.filter((F.col("_n") == 0) | (F.col("_lead") == "{") | J.is_object_variant(F.col("record")))
    rec = F.col("record")
    status = F.when(F.col("_n") == 0, F.lit(UNPARSABLE)).otherwise(wait_status(rec))
    if message_reason:
        status = F.when(rejected_message, F.col(message_reason)).otherwise(status)
    return rows.select(
        *keep,
        F.when(F.col("_n") > 0, F.col("element")).alias("element"),
        *gold_fields(rec),
        status.alias("status"),
        F.when(status == MISTYPED, F.to_json(rec))
         .when(~status.isin(VALID, NO_SECONDS), F.col("_payload")).alias("raw"))


def gold_of(outcomes: DataFrame) -> DataFrame:
    """The gold rows among :func:`curate_with_outcome` rows."""
    return select_where(outcomes, F.col("status") == VALID, ["arrival_id", "line_name", "station", "seconds"])


def quarantine_of(outcomes: DataFrame, keep: Sequence[str] = ("record_name",)) -> DataFrame:
    """Everything set aside, with its reason: mistyped records, unparsable
    payloads and, for a topic, rejected messages.  Records without a wait are
    dropped, not quarantined."""
    set_aside = outcomes.withColumnRenamed("status", "reason")
    return select_where(set_aside, ~F.col("reason").isin(VALID, NO_SECONDS), [*keep, "element", "reason", "raw"])


def validate_records(bronze: DataFrame) -> DataFrame:
    """Per record: valid, no_seconds or mistyped; per record-less payload: unparsable."""
    return curate_with_outcome(bronze).select("record_name", "element", "status")


def json_record_scan(bronze: DataFrame) -> DataFrame:
    """Records of landed payloads under a fixed schema, with the wait both as a
    long (JSON integers only) and as text, so mistyped waits stay visible."""
    records = payload_records(bronze)
    rec = F.col("record")
    return records.select(
        "record_name", "element",
        J.field_text(rec, "id").alias("id"),
        J.field_text(rec, "lineName").alias("lineName"),
        J.field_text(rec, "stationName").alias("stationName"),
        J.integer_field(rec, WAIT_FIELD).alias("timeToStation"),
        J.field_text(rec, WAIT_FIELD).alias("tts_text"))


def payload_profile(bronze: DataFrame) -> DataFrame:
    """Kind, size and first ten keys (in written order) of every landed payload."""
    p = F.col("payload")
    staged = bronze.select("record_name", "payload", J.parse_json_text(p).alias("_v"),
                           J.json_lead(p).alias("_lead"))
    kind = J.payload_kind(F.col("_v"), F.col("_lead"))
    first_item = F.get_json_object(p, "$[0]")
    first_keys = F.when(J.json_lead(first_item) == "{", F.json_object_keys(first_item))
    keys = (F.when(kind == "object", F.slice(F.json_object_keys(p), 1, 10))
            .when(kind == "list", F.coalesce(F.slice(first_keys, 1, 10), F.array().cast("array<string>"))))
    size = (F.when(kind == "list", F.json_array_length(p))
            .when(kind == "object", F.size(F.json_object_keys(p))))
    return staged.select("record_name", kind.alias("kind"), size.cast("int").alias("size"), keys.alias("keys"))


def payload_kind_counts(bronze: DataFrame) -> DataFrame:
    """Landed payloads per kind; kinds that do not occur give no row."""
    return payload_profile(bronze).groupBy("kind").agg(F.count(F.lit(1)).alias("payloads"))
