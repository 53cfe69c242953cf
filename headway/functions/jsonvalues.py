"""JSON classification of raw message values and payload text.

Everything here is a built-in expression: UTF-8 validation, ``try_parse_json``
into a variant, and variant field access.  Nothing fails on bad input; a bad
value is classified instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON white space, trimmed before looking at the first character.
JSON_WHITESPACE = " \t\n\r"

# Marks the end of a text within the array in which it is parsed.
END_OF_TEXT = "end of the text\u241c"

# Message classes and the reasons a message is skipped or rejected.
ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"
SKIP_REASONS = ("null", "empty", "json_null")
REJECT_REASONS = ("bad_utf8", "bad_json", "not_record")

# Payload kinds of a landed record.
PAYLOAD_KINDS = ("list", "object", "other", "invalid")


def json_lead(text: Column) -> Column:
    """First character of a JSON text after leading white space."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


def accept_repeated_keys() -> None:
    """Let the session's JSON parser take objects that repeat a key (the last one counts)."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_text(text: Column) -> Column:
    """The text parsed into a variant, or null when it is not one JSON document.

    Spark's parser stops after the first complete value and ignores whatever
    follows.  So the text is parsed as the first element of an array that a
    marker ends: only where the marker is the second element is the text one value.
    """
    accept_repeated_keys()
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT}"]')))
    # A function of the parsed value, so that each text is parsed once.
    return F.element_at(F.transform(F.array(wrapped), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END_OF_TEXT, F.try_variant_get(v, "$[0]", "variant"))), 1)


def is_object_variant(v: Column) -> Column:
    """Whether a variant holds a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def all_objects(v: Column) -> Column:
    """Whether a variant array holds only objects (true for an empty array)."""
    return F.forall(F.try_variant_get(v, "$", "array<variant>"), lambda e: is_object_variant(e))


def message_reason(value: Column, text: Column, parsed: Column, lead: Column) -> Column:
    """Why a message value is skipped or rejected; null when it is accepted.

    ``text`` is the value cast to a string, ``parsed`` its parsed variant and
    ``lead`` its first non-blank character.  Checks run in order, so a value is
    only parsed once it is known to be valid UTF-8.
    """
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.octet_length(value) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
            .when(is_json_null_text(text), F.lit("json_null"))
            .when(parsed.isNull(), F.lit("bad_json"))
            .when(lead == "{", F.lit(None).cast("string"))
            .when((lead == "[") & all_objects(parsed), F.lit(None).cast("string"))
            .otherwise(F.lit("not_record")))


def is_json_null_text(text: Column) -> Column:
    """Whether a text is the JSON literal null, white space around it allowed.

    The only JSON document whose value is null is that literal, so no parse is
    needed to tell it.
    """
    return F.trim(text, F.lit(JSON_WHITESPACE)) == "null"


def message_status(reason: Column) -> Column:
    """Class of a message from its reason."""
    return (F.when(reason.isNull(), F.lit(ACCEPTED))
            .when(reason.isin(*SKIP_REASONS), F.lit(SKIPPED))
            .otherwise(F.lit(REJECTED)))


def parse_when_utf8(value: Column, text: Column) -> Column:
    """:func:`parse_json_text` of the text, only for non-empty valid UTF-8 values."""
    return F.when((F.octet_length(value) > 0) & F.is_valid_utf8(text), parse_json_text(text))


def payload_kind(parsed: Column, lead: Column) -> Column:
    """'list', 'object', 'other' or 'invalid' for a parsed payload."""
    return (F.when(parsed.isNull(), F.lit("invalid"))
            .when(lead == "[", F.lit("list"))
            .when(lead == "{", F.lit("object"))
            .otherwise(F.lit("other")))


def record_elements(parsed: Column, lead: Column) -> Column:
    """Array of (position, record) candidates: an object is its own element 0,
    an array gives its elements; anything else gives none."""
    return (F.when(parsed.isNull(), F.lit(None).cast("array<variant>"))
            .when(lead == "{", F.array(parsed))
            .when(lead == "[", F.try_variant_get(parsed, "$", "array<variant>")))


def field_text(record: Column, name: str) -> Column:
    """A top-level field as text (null when absent or JSON null); exact key match."""
    return F.try_variant_get(record, f"$['{name}']", "string")


def field_type(record: Column, name: str) -> Column:
    """Variant type name of a top-level field, such as 'BIGINT', 'STRING' or 'VOID'."""
    return F.schema_of_variant(F.try_variant_get(record, f"$['{name}']", "variant"))


def integer_field(record: Column, name: str) -> Column:
    """A top-level field as a long when it is a JSON integer, else null."""
    return F.when(field_type(record, name) == "BIGINT",
                  F.try_variant_get(record, f"$['{name}']", "bigint"))
