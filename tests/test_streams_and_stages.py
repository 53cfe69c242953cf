"""Writing stages and streaming jobs: stream equals batch, restarts repeat nothing,
sinks round-trip, and budgets fail runs."""

from __future__ import annotations

import datetime as dt
import json
import os


import pandas as pd
import pytest
from pyspark.sql import functions as F

from headway.operators import feed, metrics, records
from headway.plans import cycle
from headway.session import fresh_folder
from headway.streaming import gold as gold_stream
from headway.streaming import batches, live
from tests import brute_force as bf
from tests.conftest import multiset, rows_of


def _read(spark, data_root, name, which="sf0.001"):
    return spark.read.parquet(os.path.join(data_root, which, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_gold_stream_equals_rebuild(spark, data_root, which):
    bronze = _read(spark, data_root, "bronze_files", which)
    out = fresh_folder(spark, "test-gold-stream")
    source = f"{out}/bronze"
    half = bronze.filter(F.col("offset") % 2 == 0)
    half.write.parquet(source)
    paths = gold_stream.GoldStreamPaths.below(out)
    gold_stream.refresh_gold(spark, source, paths)
    bronze.filter(F.col("offset") % 2 != 0).write.mode("append").parquet(source)
    gold_stream.refresh_gold(spark, source, paths)
    before = gold_stream.read_stream_gold(spark, paths).count()
    gold_stream.refresh_gold(spark, source, paths)
    streamed = gold_stream.read_stream_gold(spark, paths)
    assert streamed.count() == before
    batch = records.gold_of(records.curate_with_outcome(bronze))
    assert multiset(rows_of(streamed)) == multiset(rows_of(batch))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_live_figures_equal_batch(spark, data_root, which):
    gold = _read(spark, data_root, "gold_arrivals", which)
    out = fresh_folder(spark, "test-live")
    query = live.start_live_figures(spark, os.path.join(data_root, which, "gold_arrivals.parquet"),
                                    f"{out}/figures", f"{out}/checkpoint", catch_up=True)
    query.awaitTermination()
    snap = lambda figure: rows_of(live.latest_snapshot(spark, f"{out}/figures", figure))
    assert multiset(snap("headline_metrics")) == multiset(rows_of(metrics.headline_metrics(gold)))
    assert snap("busiest_stations") == rows_of(metrics.busiest_stations(gold))
    assert snap("shortest_waits") == rows_of(metrics.shortest_waits(gold))
    stats = gold.groupBy("station").agg(F.count(F.lit(1)), F.sum("seconds"), F.min("seconds"))
    assert multiset(snap("station_stats")) == multiset(rows_of(stats))


def test_refresh_interval_bounds():
    assert live.check_refresh(10) == 10
    with pytest.raises(ValueError):
        live.check_refresh(4)
    with pytest.raises(ValueError):
        live.check_refresh(61)


def test_run_every_repeats_and_stops_on_failure():
    calls = []
    cycle.run_every(lambda: calls.append(1), interval_seconds=0, cycles=3)
    assert len(calls) == 3

    def failing():
        raise RuntimeError("stage failed")
    with pytest.raises(RuntimeError):
        cycle.run_every(failing, interval_seconds=0, cycles=2)


def test_unique_folders(spark):
    assert fresh_folder(spark, "x") != fresh_folder(spark, "x")


def test_live_figures_refresh_on_new_gold(spark, data_root):
    gold = _read(spark, data_root, "gold_arrivals")
    out = fresh_folder(spark, "test-live-timer")
    source = f"{out}/gold"
    gold.filter(F.col("seconds") % 2 == 0).write.parquet(source)
    query = live.start_live_figures(spark, source, f"{out}/figures", f"{out}/checkpoint", refresh_seconds=5)
    try:
        query.processAllAvailable()
        first = rows_of(live.latest_snapshot(spark, f"{out}/figures", "headline_metrics"))
        gold.filter(F.col("seconds") % 2 != 0).write.mode("append").parquet(source)
        query.processAllAvailable()
        second = rows_of(live.latest_snapshot(spark, f"{out}/figures", "headline_metrics"))
    finally:
        query.stop()
    assert first[0][0] == gold.filter(F.col("seconds") % 2 == 0).count()
    assert multiset(second) == multiset(rows_of(metrics.headline_metrics(gold)))


def test_cycle_as_chained_streams(spark, data_root):
    import tempfile

    from headway.plans.cycle import start_cycle_streams
    raw = pd.read_parquet(os.path.join(data_root, "sf0.001", "feed_responses.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-bodies-")
    urls = []
    for rid, body in zip(raw["response_id"], raw["body"]):
        if body is None:
            continue
        path = os.path.join(folder, f"line{rid}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        urls.append("file://" + path)
    out = fresh_folder(spark, "test-cycle-streams")
    running = start_cycle_streams(spark, urls, out, poll_seconds=3600, trigger_seconds=1, refresh_seconds=5)
    try:
        running.process_all_available(timeout_seconds=300)
    finally:
        running.stop()
    gold = gold_stream.read_stream_gold(spark, gold_stream.GoldStreamPaths.below(out))
    bodies = [b for b in raw["body"] if b is not None]
    want = []
    for body in bodies:
        arr = bf.load(body)
        if arr is bf.INVALID or not isinstance(arr, list):
            continue
        objects = [e for e in arr if isinstance(e, dict)]
        if objects and len(arr) - len(objects) <= 10:
            want.extend(bf.gold_rows([json.dumps(e) for e in objects]))
    assert gold.count() > 0
    assert multiset(rows_of(gold)) == multiset(want)
    headline = rows_of(live.latest_snapshot(spark, f"{out}/figures", "headline_metrics"))
    assert headline[0][0] == len(want)


def test_live_figures_keep_the_last_refreshes(spark, data_root):
    gold = _read(spark, data_root, "gold_arrivals")
    out = fresh_folder(spark, "test-live-versions")
    write = batches.Versions(f"{out}/{live.STATION_STATS}").save
    stats = live.station_stats(gold)
    for batch_id in range(11):
        write(stats.filter(F.col("n") > batch_id), batch_id)
    versions = spark.read.parquet(f"{out}/station_stats").select(batches.VERSION).distinct().count()
    assert versions == batches.RETAINED_VERSIONS
    latest = rows_of(live.latest_snapshot(spark, out, "station_stats"))
    assert multiset(latest) == multiset(rows_of(stats.filter(F.col("n") > 10)))
