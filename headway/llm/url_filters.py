"""Allow or block web addresses by listed rules, and by rules mined from labelled addresses.

A listed rule is a host and the start of a path; it holds for the host and its
subdomains, and the longest rule that fits decides.  Where none fits, association rules
do: FP-growth finds sets of tokens (the labels of the host, the segments of the path) that go
with a label often enough and surely enough.  They are kept by their rarest token, an
inverted index that a page's own tokens look up.  Everything here is built from Spark SQL
functions and Spark's FP-growth.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES = "host string, path string, verdict string"
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.8
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Before a label among the tokens; no token has a slash.
_LABEL = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def tokens_of(host: Column, path: Column) -> Column:
    """The labels of the host, each with a dot behind it, and the segments of the path, each once."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(x, F.lit(".")))
    return F.array_distinct(F.concat(labels, F.filter(F.split(path, "/"), lambda x: x != "")))


def apply_listed_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``listed``, the text and verdict of the longest rule that fits, or nulls.

    ``places`` has host and path; ``rules`` (host, path, verdict) may be long: it is joined by
    host, once for each number of labels that its hosts have.  Of rules of equal length, blocking ones win.
    """
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.col("verdict"), F.col("path"))).alias("rules"))
    by_host = by_host.withColumn("labels", F.size(F.split("host", r"\.")))
    found = places.withColumn("_fit", F.array().cast(by_host.schema["rules"].dataType))
    for (labels,) in sorted(by_host.select("labels").distinct().collect()):
        own = by_host.where(F.col("labels") == labels).select(F.col("host").alias("_host"), F.col("rules").alias("_rules"))
        found = found.join(own, F.substring_index("host", ".", -labels) == F.col("_host"), "left")
        fitting = F.filter("_rules", lambda r: F.col("path").startswith(r["path"]))
        found = found.withColumn("_fit", F.concat("_fit", F.coalesce(F.transform(fitting, lambda r: F.struct(
            r["length"].alias("length"), r["verdict"].alias("verdict"), F.concat("_host", r["path"]).alias("path"))), "_fit"))).drop("_host", "_rules")
    best = F.array_max("_fit")
    return found.withColumn("rule", best["path"]).withColumn("listed", best["verdict"]).drop("_fit")


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Sets of tokens that go with a label: tokens, verdict, confidence, support.

    ``labelled`` has tokens and verdict.  A rule's support is the share of labelled rows with
    its tokens and label, its confidence the share of those with its tokens that have the label.
    """
    items = labelled.where("verdict IS NOT NULL").select(F.array_append("tokens", F.concat(F.lit(_LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    label = F.col("consequent")[0]
    return model.associationRules.where(label.startswith(_LABEL) & ~F.exists("antecedent", lambda t: t.startswith(_LABEL))).select(
        F.col("antecedent").alias("tokens"), F.substring(label, len(_LABEL) + 1, 1 << 30).alias("verdict"), "confidence", "support")


def rule_index(rules: DataFrame) -> DataFrame:
    """One row with the column ``index``: rules by that token of theirs which the fewest rules share."""
    numbered = rules.select(F.struct("confidence", F.size("tokens").alias("size"), "support", "verdict", "tokens").alias("rule"))
    tokens = numbered.select("rule", F.explode("rule.tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n"))
    rarest = tokens.join(shared, "token").groupBy("rule").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    lists = rarest.groupBy("token").agg(F.collect_list("rule").alias("rules"))
    return lists.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index"))


def apply_mined_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined``, the verdict of the surest mined rule whose tokens a row all has, or null.

    Support bounds the rules, so their index is one value that every task looks tokens up in;
    rows stay where they are.
    """
    index = rule_index(rules).scalar()
    listed = F.flatten(F.transform("tokens", lambda t: F.coalesce(F.element_at("_index", t), F.array())))
    fitting = F.filter(listed, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    return places.withColumn("_index", index).withColumn("mined", F.array_max(fitting)["verdict"]).drop("_index")


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = ALLOW, least_support: float = LEAST_SUPPORT,
                    least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Every page with host, path, the listed rule that fits and the verdict.

    The pages that a listed rule judges are the labelled ones from which the rules for the others are
    mined; ``default`` holds where no rule fits.  A null address and one without ``://`` have an empty
    host and path.  Every row is judged by itself, repeated rows and rows without an id included.
    """
    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = apply_listed_rules(places, rules).withColumn("tokens", tokens_of(F.col("host"), F.col("path")))
    mined = mine_rules(listed.select("tokens", F.col("listed").alias("verdict")), least_support, least_confidence)
    return apply_mined_rules(listed, mined).select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(default)).alias("verdict"))
