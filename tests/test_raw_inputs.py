"""Operators on raw messages, payloads, feed responses and listings, checked against
plain-Python versions on the small and the odd tables and on made-up edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from headway.operators import feed, layers, messages, records
from headway.plans import raw as raw_jobs
from headway.schemas import TOPIC_SCHEMA
from tests import brute_force as bf
from tests.conftest import multiset, rows_of

WHICH = ["sf0.001", "odd"]


def _table(data_root, which, name):
    return pd.read_parquet(os.path.join(data_root, which, f"{name}.parquet"))


def _spark_table(spark, data_root, which, name):
    return spark.read.parquet(os.path.join(data_root, which, f"{name}.parquet"))


# Made-up message values covering every class.
ODD_VALUES = [None, b"", b"null", b" \n null \t", b"\xff\xfe", b'{"id":', b"   ", b"42", b'"text"',
              b"[1, {}]", b"[]", b'[{"a": 1}, {"b": 2}]', b'{"timeToStation": 5}', b"true",
              b'{"a": 1} trailing', b'[{"a": 1}] ]x', b'"text" x', b" {\"a\": 2}\r\n"]


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 3, 2, 5, 0, 0), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_classify_made_up_values(spark):
    got = {o: (s, r) for _, o, s, r, _ in rows_of(messages.decode_messages(_messages(spark, ODD_VALUES)))}
    want = {i: bf.classify(v) for i, v in enumerate(ODD_VALUES)}
    assert got == want


@pytest.mark.parametrize("which", WHICH)
def test_decode_messages(spark, data_root, which):
    raw = _table(data_root, which, "topic_messages")
    want = []
    for p, o, v in zip(raw["partition"], raw["offset"], raw["value"]):
        status, reason = bf.classify(v)
        want.append((p, o, status, reason, bytes(v).decode("utf-8") if status == "accepted" else None))
    got = rows_of(messages.decode_messages(_spark_table(spark, data_root, which, "topic_messages")))
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("which", WHICH)
def test_run_counts_and_drop_null(spark, data_root, which):
    raw = _table(data_root, which, "topic_messages")
    classes = [bf.classify(v)[0] for v in raw["value"]]
    topic = _spark_table(spark, data_root, which, "topic_messages")
    (counts,) = rows_of(messages.run_counts(messages.classify_messages(topic)))
    assert counts == (classes.count("accepted"), classes.count("skipped"), classes.count("rejected"))
    kept = messages.drop_null_messages(topic).count()
    assert kept == sum(1 for v in raw["value"] if bf.classify(v)[1] not in ("null", "empty", "json_null"))


def test_empty_topic_counts(spark):
    empty = _messages(spark, [])
    assert rows_of(messages.run_counts(messages.classify_messages(empty))) == [(0, 0, 0)]


@pytest.mark.parametrize("which", WHICH)
def test_message_preview(spark, data_root, which):
    raw = _table(data_root, which, "topic_messages").sort_values(["partition", "offset"], kind="stable")
    want = []
    for p, o, v in zip(raw["partition"], raw["offset"], raw["value"]):
        if bf.classify(v)[0] == "accepted":
            j = json.loads(bytes(v).decode("utf-8"))
            if isinstance(j, dict):
                want.append((p, o, bf.as_text(j.get("lineName")) or "N/A", bf.as_text(j.get("stationName")) or "N/A"))
    got = rows_of(messages.message_preview(_spark_table(spark, data_root, which, "topic_messages")))
    assert got == want[:5]


def test_landing_names(spark):
    msgs = spark.createDataFrame(
        [(None, b"{}", "t", 3, 1000000017, dt.datetime(2026, 3, 2, 5, 0, 1, 2), 0)], TOPIC_SCHEMA)
    (row,) = rows_of(messages.landing_names(msgs))
    assert row[3] == "arrivals_raw_20260302T050001000002_p3_o1000000017.json"


@pytest.mark.parametrize("which", WHICH)
def test_curation_matches_python(spark, data_root, which):
    raw = _table(data_root, which, "bronze_files")
    bronze = _spark_table(spark, data_root, which, "bronze_files")
    got = rows_of(records.gold_of(records.curate_with_outcome(bronze)))
    assert multiset(got) == multiset(bf.gold_rows(raw["payload"]))


@pytest.mark.parametrize("which", WHICH)
def test_validate_records(spark, data_root, which):
    raw = _table(data_root, which, "bronze_files")
    want = []
    for name, payload in zip(raw["record_name"], raw["payload"]):
        recs = bf.records(payload)
        if not recs:
            want.append((name, None, "unparsable"))
        else:
            want.extend((name, i, bf.wait_status(r)) for i, r in recs)
    got = rows_of(records.validate_records(_spark_table(spark, data_root, which, "bronze_files")))
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("which", WHICH)
def test_json_record_scan(spark, data_root, which):
    raw = _table(data_root, which, "bronze_files")
    want = []
    for name, payload in zip(raw["record_name"], raw["payload"]):
        for i, r in bf.records(payload) or []:
            t = r.get("timeToStation")
            want.append((name, i, bf.as_text(r.get("id")), bf.as_text(r.get("lineName")),
                         bf.as_text(r.get("stationName")), t if bf.is_json_integer(t) else None,
                         bf.as_text(t)))
    got = rows_of(records.json_record_scan(_spark_table(spark, data_root, which, "bronze_files")))
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("which", WHICH)
def test_payload_profile(spark, data_root, which):
    raw = _table(data_root, which, "bronze_files")
    want = [(n, *bf.payload_profile(p)) for n, p in zip(raw["record_name"], raw["payload"])]
    got = rows_of(records.payload_profile(_spark_table(spark, data_root, which, "bronze_files")))
    assert multiset(got) == multiset(want)
    counts = dict(rows_of(records.payload_kind_counts(_spark_table(spark, data_root, which, "bronze_files"))))
    kinds = [k for _, k, _, _ in want]
    assert counts == {k: kinds.count(k) for k in set(kinds)}


# Made-up feed bodies: the dirty shapes a poll can return.
BODIES = [
    (1, 200, '[{"id": "1", "batch_index": 9}, {"id": "2", "x": null}]'),
    (2, 200, '[{"id": "3"}, 7, {"id": "4", "timing": {"a": [1, 2]}}]'),
    (3, 200, '{"id": "5"}'),
    (4, 200, "[]"),
    (5, 503, "[]"),
    (6, None, None),
    (7, 200, "<html>busy</html>"),
    (8, 200, '[{"id": "6"}, ' + ", ".join(["7"] * 11) + "]"),
    (9, 200, "[7, null, \"s\"]"),
    (10, 200, '[{"id": "7"'),
]


def _responses(spark, bodies=BODIES):
    rows = [(rid, "https://feed.invalid/Line/x/Arrivals", dt.datetime(2026, 3, 2, 5, 0, 1, 500000), status, body)
            for rid, status, body in bodies]
    return spark.createDataFrame(rows, "response_id bigint, url string, fetched_at timestamp, "
                                       "http_status int, body string")


def _feed_expectations(bodies):
    split, elements, producer = {}, [], {}
    for rid, status, body in bodies:
        reason = bf.split_reason(status, body)
        split[rid] = (reason is None, reason)
        if reason is not None:
            producer[rid] = ("rejected", 0, 0)
            continue
        arr = json.loads(body)
        objects = sum(isinstance(e, dict) for e in arr)
        failed = len(arr) - objects
        aborted = objects == 0 or failed > 10
        producer[rid] = ("aborted" if aborted else "sent", 0 if aborted else objects, failed)
        elements.extend((rid, i, e) for i, e in enumerate(arr))
    return split, elements, producer


def test_feed_made_up_bodies(spark):
    responses = _responses(spark)
    split, elements, producer = _feed_expectations(BODIES)
    assert {r: (u, why) for r, u, why in rows_of(feed.split_responses(responses))} == split
    got = rows_of(feed.explode_feed(responses))
    assert {(r, i): json.loads(e) for r, i, e, _ in got} == {(r, i): e for r, i, e in elements}
    assert {(r, i): rec for r, i, _, rec in got} == {(r, i): isinstance(e, dict) for r, i, e in elements}
    assert {r: (o, s, f) for r, o, s, f in rows_of(feed.producer_run_counts(responses))} == producer


def test_stamp_and_encode(spark):
    responses = _responses(spark)
    stamped = {(r, i): json.loads(rec) for r, i, rec in rows_of(feed.stamp_records(responses))}
    _, elements, _ = _feed_expectations(BODIES)
    want = {}
    for r, i, e in elements:
        if isinstance(e, dict):
            rec = {k: v for k, v in e.items() if k not in bf.STAMP_FIELDS}
            rec.update(ingested_at="2026-03-02T05:00:01.500000", batch_index=i)
            want[(r, i)] = rec
    assert stamped == want
    encoded = rows_of(feed.encode_messages(feed.stamp_records(responses)))
    assert {(r, i): json.loads(bytes(v).decode("utf-8")) for r, i, v in encoded} == want
    published = {(r, i) for r, i, _ in rows_of(feed.ingest_feed(responses))}
    assert published == {k for k in want if k[0] in (1, 2)}


@pytest.mark.parametrize("which", WHICH)
def test_feed_tables(spark, data_root, which):
    raw = _table(data_root, which, "feed_responses")
    bodies = [(r, None if pd.isna(s) else int(s), b) for r, s, b in
              zip(raw["response_id"], raw["http_status"], raw["body"])]
    split, elements, producer = _feed_expectations(bodies)
    responses = _spark_table(spark, data_root, which, "feed_responses")
    assert {r: (u, why) for r, u, why in rows_of(feed.split_responses(responses))} == split
    assert {r: (o, s, f) for r, o, s, f in rows_of(feed.producer_run_counts(responses))} == producer
    got = rows_of(feed.explode_feed(responses))
    assert {(r, i): json.loads(e) for r, i, e, _ in got} == {(r, i): e for r, i, e in elements}


@pytest.mark.parametrize("which", WHICH)
def test_layer_listing(spark, data_root, which):
    raw = _table(data_root, which, "layer_files")
    listing = _spark_table(spark, data_root, which, "layer_files")
    for layer, pattern in (("bronze", "*"), ("bronze", "*.json"), ("gold", "*.parquet"), ("exports", "*.json")):
        prefix = f"/data/{layer}/"
        want = [(p, n) for p, d, n in zip(raw["path"], raw["is_dir"], raw["length"])
                if not d and p.startswith(prefix) and bf.glob_match(p.rsplit("/", 1)[-1], pattern)]
        got = rows_of(layers.list_layer_files(listing, layer, pattern=pattern))
        assert multiset(got) == multiset(want)
    inventory = {r[0]: r[1:] for r in rows_of(layers.layer_inventory(
        listing, (("bronze", "*.json"), ("gold", "*.parquet"), ("quarantine", "*"), ("nowhere", "*"))))}
    for layer, pattern in (("bronze", "*.json"), ("gold", "*.parquet"), ("quarantine", "*"), ("nowhere", "*")):
        files = [n for p, d, n in zip(raw["path"], raw["is_dir"], raw["length"])
                 if not d and p.startswith(f"/data/{layer}/") and bf.glob_match(p.rsplit("/", 1)[-1], pattern)]
        exists = any(d and p == f"/data/{layer}" for p, d in zip(raw["path"], raw["is_dir"]))
        status = "missing" if not exists else ("empty" if not files else "present")
        assert inventory[layer] == (status, len(files), sum(files), sum(files) / 1048576)


def test_export_keys(spark, data_root):
    raw = _table(data_root, "sf0.001", "layer_files")
    listing = _spark_table(spark, data_root, "sf0.001", "layer_files")
    day = dt.date(2026, 3, 9)
    got = dict(rows_of(layers.export_keys(listing, day)))
    want = {p: "gold/2026/03/09/" + p.rsplit("/", 1)[-1] for p, d in zip(raw["path"], raw["is_dir"])
            if not d and bf.fnmatch.fnmatchcase(p.rsplit("/", 1)[-1], "transformed_*.json")}
    assert got == want


def test_curate_from_records_equals_outcomes(spark, data_root):
    bronze = _spark_table(spark, data_root, "odd", "bronze_files")
    direct = rows_of(records.curate(records.payload_records(bronze)))
    via_outcomes = rows_of(records.gold_of(records.curate_with_outcome(bronze)))
    assert multiset(direct) == multiset(via_outcomes)


@pytest.mark.parametrize("which", WHICH)
def test_curation_quarantine(spark, data_root, which):
    raw = _table(data_root, which, "bronze_files")
    want = []
    for name, payload in zip(raw["record_name"], raw["payload"]):
        recs = bf.records(payload)
        if not recs:
            want.append((name, None, "unparsable", payload))
        else:
            want.extend((name, i, "mistyped", None) for i, r in recs if bf.wait_status(r) == "mistyped")
    got = rows_of(raw_jobs.curation_quarantine(spark, os.path.join(data_root, which)))
    assert multiset([(n, e, r) for n, e, r, _ in got]) == multiset([(n, e, r) for n, e, r, _ in want])
    texts = {(n, e): t for n, e, r, t in got}
    assert all(texts[(n, e)] == p for n, e, r, p in want if r == "unparsable")
    assert all(bf.wait_status(json.loads(texts[(n, e)])) == "mistyped" for n, e, r, _ in want if r == "mistyped")
