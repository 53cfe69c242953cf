"""Plain-Python statements of what the raw-data operators return, row by row.

They use the standard ``json`` module and serve only as an independent check of
the Spark operators on small tables.
"""

from __future__ import annotations

import fnmatch
import json

STAMP_FIELDS = ("ingested_at", "batch_index")


def load(text):
    """Parsed JSON, or a marker when the text is not valid JSON."""
    try:
        return json.loads(text)
    except ValueError:
        return INVALID


INVALID = object()


def classify(value):
    if value is None:
        return "skipped", "null"
    if len(value) == 0:
        return "skipped", "empty"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "rejected", "bad_utf8"
    j = load(text)
    if j is INVALID:
        return "rejected", "bad_json"
    if j is None:
        return "skipped", "json_null"
    if isinstance(j, dict) or (isinstance(j, list) and all(isinstance(e, dict) for e in j)):
        return "accepted", None
    return "rejected", "not_record"


def records(payload):
    """(element, record) pairs of a payload; None when it is not valid JSON."""
    j = load(payload) if payload is not None else INVALID
    if j is INVALID:
        return None
    if isinstance(j, dict):
        return [(0, j)]
    if isinstance(j, list):
        return [(i, e) for i, e in enumerate(j) if isinstance(e, dict)]
    return []


def is_json_integer(v):
    return type(v) is int and -(2 ** 63) <= v < 2 ** 63


def wait_status(rec):
    v = rec.get("timeToStation")
    if v is None:
        return "no_seconds"
    return "valid" if is_json_integer(v) else "mistyped"


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def gold_rows(payloads):
    out = []
    for p in payloads:
        for _, rec in records(p) or []:
            if wait_status(rec) == "valid":
                out.append((as_text(rec.get("id")), as_text(rec.get("lineName")),
                            as_text(rec.get("stationName")), rec["timeToStation"]))
    return out


def payload_profile(payload):
    j = load(payload) if payload else INVALID
    if j is INVALID:
        return "invalid", None, None
    if isinstance(j, list):
        first = j[0] if j else None
        return "list", len(j), (list(first.keys())[:10] if isinstance(first, dict) else [])
    if isinstance(j, dict):
        return "object", len(j), list(j.keys())[:10]
    return "other", None, None


def split_reason(status, body):
    if status is None or body is None:
        return "no_response"
    if status != 200:
        return "http_error"
    j = load(body)
    if j is INVALID or not isinstance(j, list):
        return "not_array"
    return None


def glob_match(name, pattern):
    return not name.startswith((".", "_")) and fnmatch.fnmatchcase(name, pattern)
