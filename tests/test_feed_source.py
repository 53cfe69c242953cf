"""The feed data source polls on the executors and stores responses before use."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from headway.operators import feed
from headway.session import fresh_folder
from headway.sources.feed import poll_feed, read_feed, stream_feed
from tests.conftest import rows_of


def _files(bodies):
    folder = tempfile.mkdtemp(prefix="feed-")
    urls = []
    for i, body in enumerate(bodies):
        path = os.path.join(folder, f"line{i}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        urls.append("file://" + path)
    return urls


def test_read_feed_polls_each_url(spark):
    urls = _files(['[{"id": "1", "timeToStation": 5}]', "<html>busy</html>"])
    rows = sorted(rows_of(read_feed(spark, urls).select("url", "http_status", "body")))
    assert [(u, s) for u, s, _ in rows] == [(urls[0], 200), (urls[1], 200)]
    assert rows[1][2] == "<html>busy</html>"


def test_unreachable_url_is_recorded(spark):
    missing = "file:///nonexistent/feed.json"
    (row,) = rows_of(read_feed(spark, [missing]).select("http_status", "body"))
    assert row == (None, None)


def test_poll_feed_stores_with_increasing_ids(spark):
    urls = _files(['[{"id": "1"}]', '[{"id": "2"}, 7]'])
    path = f"{fresh_folder(spark, 'responses')}/feed_responses"
    first = rows_of(poll_feed(spark, urls, path).select("response_id", "url"))
    second = rows_of(poll_feed(spark, urls[:1], path).select("response_id", "url"))
    assert sorted(first) == [(0, urls[0]), (1, urls[1])]
    assert second == [(2, urls[0])]
    counts = {r: (o, s, f) for r, o, s, f in rows_of(feed.producer_run_counts(spark.read.parquet(path)))}
    assert counts == {0: ("sent", 1, 0), 1: ("sent", 1, 1), 2: ("sent", 1, 0)}


def test_fail_on_error(spark):
    with pytest.raises(Exception):
        read_feed(spark, ["file:///nonexistent/feed.json"], fail_on_error=True).collect()


def test_stream_feed_polls_once_per_interval(spark):
    urls = _files(['[{"id": "1", "timeToStation": 5}]', "[7]"])
    out = fresh_folder(spark, "feed-stream")
    hourly = dict(interval_seconds=3600, available_now=True)
    stream_feed(spark, urls, f"{out}/responses", f"{out}/checkpoint", **hourly)
    first = rows_of(spark.read.parquet(f"{out}/responses").select("response_id", "url", "http_status"))
    assert sorted(u for _, u, _ in first) == sorted(urls) and {s for _, _, s in first} == {200}
    # Within the same interval a rerun polls nothing.
    stream_feed(spark, urls, f"{out}/responses", f"{out}/checkpoint", **hourly)
    assert spark.read.parquet(f"{out}/responses").count() == 2


def test_stream_feed_polls_again_in_a_new_interval(spark):
    urls = _files(['[{"id": "1"}]'])
    out = fresh_folder(spark, "feed-stream-fast")
    stream_feed(spark, urls, f"{out}/responses", f"{out}/checkpoint", interval_seconds=1, available_now=True)
    time.sleep(1.2)
    stream_feed(spark, urls, f"{out}/responses", f"{out}/checkpoint", interval_seconds=1, available_now=True)
    stored = rows_of(spark.read.parquet(f"{out}/responses").select("response_id", "url"))
    assert len(stored) == 2 and len({r for r, _ in stored}) == 2
