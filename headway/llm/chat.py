"""Render conversations as training text that reads back to the same turns.

An assistant turn is ``<s>text</s>``; any other turn is ``[INST]role``, a line break,
``text[/INST]``.  A turn is rendered as it is and parsed again; where the parser
recovers something else, its control strings are escaped: a backslash goes behind
their first character, also behind those already there, so unescaping takes exactly
one away.  Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN_END = r"(?<=</s>|\[/INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), F.url_encode(role), F.lit("\n"), text, F.lit("[/INST]")))


def parse_turns(formatted: Column) -> Column:
    """The turns of rendered text as an array of (role, text)."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        spoken = part.startswith("<s>")
        return F.struct(
            F.when(spoken, "assistant").otherwise(F.url_decode(F.substring(part, F.lit(7), line - 7))).alias("role"),
            unescape(F.when(spoken, F.substring(part, F.lit(4), F.length(part) - 7))
                     .otherwise(F.substring(part, line + 1, F.length(part) - line - 7))).alias("text"))

    return F.transform(F.filter(F.split(formatted, _TURN_END), lambda part: part != ""), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and turns as read back from it.

    Takes conv_id, turn, role and text.  Turns follow their number; turns of equal
    number follow their rendered text, and a null number comes first.  A null role
    or text reads back as an empty one.  The text that a model learns from is that of
    the assistant's turns: ``loss_chars`` holds, per turn, how many characters of its
    text count, after the opening ``<s>`` (0 for other turns).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    raw = render_turn(F.col("role"), F.col("text"))
    same = parse_turns(raw) == F.array(F.struct("role", "text"))
    rendered = plain.select("conv_id", "turn", F.when(same, raw).otherwise(
        render_turn(F.col("role"), escape(F.col("text")))).alias("rendered"))
    joined = rendered.groupBy("conv_id").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "rendered"))),
                    lambda t: t["rendered"]), "").alias("formatted"))
    read = joined.withColumn("turns", parse_turns(F.col("formatted")))
    return read.withColumn("loss_chars", F.transform(
        "turns", lambda t: F.when(t["role"] == "assistant", F.length(t["text"])).otherwise(0)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Fingerprints of formatted conversations, to compare them with their source.

    Returns conv_id, n_turns, turns_sha256 (over role and text of every turn, each
    followed by a line break), loss_chars and loss_sha256 (over the assistant's texts
    on end), and formatted_chars.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
