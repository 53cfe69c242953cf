"""Schema report, feed outages and the incremental export against plain versions."""

from __future__ import annotations

import glob
import os
import re

import pytest

from headway.operators import feed
from tests import brute_force as bf
from tests.conftest import multiset, rows_of
from tests.test_recovery import local


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_outages_are_unbroken(spark, data_root, which):
    polls = spark.read.parquet(f"{data_root}/{which}/feed_responses.parquet").unionByName(spark.read.parquet(f"{data_root}/{which}/poll_log.parquet"))
    by_line = {}
    for row in polls.collect():
        named = re.search(r"/line/([^/?#]+)", row["url"], re.I)
        lines = {x for x in named[1].lower().split(",") if x} if named else set()
        usable = row["http_status"] == 200 and row["body"] is not None and isinstance(bf.load(row["body"]), list)
        for line in lines or {None}:
            by_line.setdefault(line, []).append((row["fetched_at"], row["response_id"], usable))
    want = []
    for line, rows in by_line.items():
        down = []
        for at, response, usable in [*sorted(rows), (None, None, True)]:
            if usable and down:
                want.append((line, down[0][1], down[0][0], at, len(down)))
                down = []
            elif not usable:
                down.append((at, response))
    got = feed.feed_outages(polls).select("line_id", "response_id", "started_at", "ended_at", "polls")
    assert multiset(rows_of(got)) == multiset(want) and want


def test_outages_of_a_line_with_many_polls(spark):
    n = 200_000
    polls = spark.range(n).selectExpr(
        "id AS response_id", "'https://feed.test/Line/amber/Arrivals' AS url", "timestamp_seconds(id) AS fetched_at",
        "if(id % 4 = 0, 200, 500) AS http_status", "'[]' AS body")
    outages = feed.feed_outages(polls)
    # A frame from each poll to the line's last would go through 20 billion rows.
    assert "unboundedfollowing" not in outages._jdf.queryExecution().toString().lower()
    row = outages.selectExpr("count(*)", "sum(polls)", "count_if(ended_at = started_at + interval 3 seconds)", "count_if(ended_at IS NULL)").first()
    assert tuple(row) == (n // 4, n // 4 * 3, n // 4 - 1, 1)


def exported_files(target):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{local(target)}/year=*/month=*/day=*/part-*")}
