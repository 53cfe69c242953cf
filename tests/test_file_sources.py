"""Landed record files and storage listings read straight from a file system."""

from __future__ import annotations

import json
import os
import tempfile

from headway.operators import records
from headway.sources import files
from tests.conftest import multiset, rows_of

# Made-up landed files: an object, an array of two objects, a truncated write and an empty file.
LANDED = {
    "arrivals_raw_20260302T050000000001_p0_o1.json": json.dumps(
        {"id": "1", "lineName": "Amber", "stationName": "St. Paul's", "timeToStation": 70}, indent=2),
    "arrivals_raw_20260302T050000000002_p0_o2.json": json.dumps(
        [{"id": "2", "stationName": "Écluse", "timeToStation": "70"}, {"id": "3", "timeToStation": 5}], indent=2),
    "arrivals_raw_20260302T050000000003_p1_o3.json": '{\n  "id": "4",\n  "timeTo',
    "arrivals_raw_20260302T050000000004_p1_o4.json": "",
}


def _landed_folder():
    folder = tempfile.mkdtemp(prefix="landed-")
    for name, text in LANDED.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    with open(os.path.join(folder, ".test_write"), "w") as f:
        f.write("ok")
    return folder


def test_read_json_records(spark):
    folder = _landed_folder()
    rows = rows_of(files.read_json_records(spark, f"{folder}/*.json").filter("id IS NOT NULL")
                   .select("id", "lineName", "stationName", "timeToStation"))
    assert sorted(rows) == [("1", "Amber", "St. Paul's", "70"), ("2", None, "Écluse", "70"), ("3", None, None, "5")]


def test_landed_payloads_curate_like_bronze(spark):
    folder = _landed_folder()
    payloads = files.read_landed_payloads(spark, f"{folder}/*.json")
    gold = rows_of(records.gold_of(records.curate_with_outcome(payloads)))
    assert multiset(gold) == multiset([("1", "Amber", "St. Paul's", 70), ("3", None, None, 5)])
    statuses = sorted((n[-7:], e, s) for n, e, s in rows_of(records.validate_records(payloads)))
    assert statuses == [("o1.json", 0, "valid"), ("o2.json", 0, "mistyped"), ("o2.json", 1, "valid"),
                        ("o3.json", None, "unparsable")]


def test_list_files_reads_no_content(spark):
    folder = _landed_folder()
    listed = rows_of(files.list_files(spark, folder, "*.json").select("path", "length"))
    sizes = {os.path.basename(p): n for p, n in listed}
    expected = {name: len(text.encode("utf-8")) for name, text in LANDED.items() if text}
    assert sizes == expected
