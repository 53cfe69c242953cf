"""Bad input, failed attempts and damaged files must neither lose rows nor repeat them."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.functions.jsonvalues import parse_json_text
from headway.operators import records
from headway.schemas import TOPIC_SCHEMA
from headway.session import fresh_folder
from headway.sources.feed import poll_feed

WHOLE = ['{"a": 1}', ' [1, 2] ', "42", '"x"', '{"a": 1, "a": 2}', "[]", "null"]
BROKEN = ['{"a": 1}\n{"a": 2}', "[1] [2]", '{"a": 1},{"a": 2}', "42 abc", '{"a": 1}] [{"a": 2}', '{"a": 1} x', "", "{", "1,2"]


def local(path: str) -> str:
    return path.removeprefix("file:")


def add_messages(spark, log: str, values: list[str], start: int) -> None:
    rows = [(None, v.encode(), "arrivals_raw", 0, start + i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.current_timestamp()).coalesce(1).write.mode(
        "append").parquet(log)


def forget_last_commit(checkpoint: str) -> None:
    """What a failure between a batch's output and its commit leaves behind."""
    commits = [c for c in glob.glob(f"{local(checkpoint)}/commits/*") if os.path.basename(c).isdigit()]
    last = max(commits, key=lambda c: int(os.path.basename(c)))
    os.rename(last, f"{tempfile.mkdtemp()}/commit")
    crc = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(crc):
        os.rename(crc, f"{tempfile.mkdtemp()}/crc")


def test_only_whole_json_documents_parse(spark):
    texts = spark.createDataFrame([(t,) for t in WHOLE + BROKEN], "text string")
    parsed = {r[0]: r[1] for r in texts.select("text", parse_json_text(F.col("text")).isNotNull()).collect()}
    assert [t for t in WHOLE if not parsed[t]] == [] and [t for t in BROKEN if parsed[t]] == []


def test_records_without_a_wait_carry_no_payload(spark):
    payload = "[" + ",".join(['{"id": "1"}'] * 2000) + "]"
    outcomes = records.curate_with_outcome(spark.createDataFrame([("a", payload)], "record_name string, payload string"))
    assert outcomes.agg(F.count("*"), F.count("raw")).first() == (2000, 0)


def test_an_address_may_name_several_lines(spark):
    path = f"{tempfile.mkdtemp()}/amber,jade.json"
    with open(path, "w") as file:
        file.write("[]")
    polls = poll_feed(spark, [f"file://{path}"] * 2, f"{fresh_folder(spark, 'polls')}/responses")
    assert sorted((r["response_id"], r["body"]) for r in polls.collect()) == [(0, "[]"), (1, "[]")]
