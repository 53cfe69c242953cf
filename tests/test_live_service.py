"""Repeated cycles and running services: nothing counts twice, whatever is stopped, repeated or sent again."""

from __future__ import annotations

import glob
import os
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.operators import feed, metrics, records
from headway.plans import cycle
from headway.schemas import FEED_SCHEMA, GOLD_SCHEMA
from headway.session import fresh_folder
from headway.sources import storage
from headway.streaming import dashboard, gold, hourly, live
from tests.conftest import multiset, rows_of
from tests.test_recovery import add_messages, forget_last_commit, local


def table(spark, data_root, name, which="sf0.001"):
    return spark.read.parquet(f"{data_root}/{which}/{name}.parquet")


def gold_from(responses):
    """What one batch pass over the responses gives."""
    payloads = feed.ingest_feed(responses).select(F.col("value").cast("string").alias("payload"), F.lit("").alias("record_name"))
    return records.gold_of(records.curate_with_outcome(payloads))


def test_polling_without_usable_responses(spark):
    folder = fresh_folder(spark, "test-polling-nothing")
    for rows in ([], [(1, "http://feed/Line/a", None, 503, "busy")]):
        report = cycle.polling_cycle(spark, spark.createDataFrame(rows, FEED_SCHEMA), folder)
        assert (report.responses, report.published, report.gold_rows) == (len(rows), 0, 0)


def test_redoing_any_stage_changes_no_figure(spark, data_root):
    responses, folder = table(spark, data_root, "feed_responses", "sf0.01"), fresh_folder(spark, "test-continuous")
    source = f"{folder}/polls"
    checkpoints = [f"{folder}/checkpoints/{stage}" for stage in ("publishing", "bronze", "gold", "live")]
    for part in range(2):
        responses.where(F.col("response_id") % 2 == part).write.mode("append").parquet(source)
        for _ in range(2):
            running = cycle.start_response_streams(spark, source, folder, trigger_seconds=1, refresh_seconds=5)
            try:
                running.process_all_available(timeout_seconds=200)
            finally:
                running.stop()
            for checkpoint in checkpoints:
                forget_last_commit(checkpoint)
    figures = live.latest_snapshot(spark, f"{folder}/figures", live.STATION_STATS)
    assert multiset(rows_of(figures)) == multiset(rows_of(live.station_stats(gold_from(responses))))


def test_a_fresh_session_streams_repeated_keys(tmp_path):
    """A stream keeps the settings that its session has when it starts, so this needs a session of its own."""
    script = f"""
from headway.session import build_session
from headway.sources.topic import Topic
from headway.streaming import landing
from tests.test_recovery import add_messages
spark = build_session(master="local[2]", shuffle_partitions=2)
topic, paths = Topic("arrivals_raw", log_path="{tmp_path}/topic"), landing.LandingPaths.below("{tmp_path}")
add_messages(spark, topic.log_path, ['{{"id": "1", "id": "2"}}'], 0)
landing.land_bronze(spark, topic, paths)
print("landed", landing.read_bronze(spark, paths).count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", script], cwd=root, capture_output=True, text=True, timeout=200)
    assert "landed 1" in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("content", [b"", b"PAR1 cut off"])
def test_unreadable_files_fail_the_storage_check(spark, content):
    root = fresh_folder(spark, "test-storage-damage")
    spark.range(3).write.parquet(f"{root}/bronze")
    with open(f"{local(root)}/bronze/part-x.parquet", "wb") as file:  # deliberately damaged for the test
        file.write(content)
    with pytest.raises(Exception, match="(?i)no content|parquet|footer"):
        storage.storage_check(spark, root)


def test_seen_offsets_stay_few_ranges():
    draw, ranges, seen = random.Random(6), np.empty((0, 2), np.int64), set()
    for _ in range(300):
        new = np.array([draw.randrange(400) for _ in range(draw.randrange(6))], np.int64)
        assert hourly.is_seen(ranges, new).tolist() == [x in seen for x in new.tolist()]
        ranges = hourly.add_offsets(ranges, new)
        seen |= set(new.tolist())
        assert {x for start, end in ranges.tolist() for x in range(start, end)} == seen
        assert (ranges[1:, 0] > ranges[:-1, 1]).all()


def test_dashboard_follows_gold_and_stations(spark, data_root):
    arrivals, stations, out = table(spark, data_root, "gold_arrivals"), table(spark, data_root, "stations"), fresh_folder(spark, "test-dashboard")
    source = f"{out}/gold"
    assert dashboard.read_dashboard(spark, f"{out}/state", stations).count() == 0
    for part in (arrivals.where("seconds > 400"), arrivals.where("seconds <= 400")):
        part.write.mode("append").parquet(source)
        dashboard.start_dashboard(spark, source, f"{out}/state", f"{out}/checkpoint", catch_up=True).awaitTermination()
    forget_last_commit(f"{out}/checkpoint")
    dashboard.start_dashboard(spark, source, f"{out}/state", f"{out}/checkpoint", catch_up=True).awaitTermination()

    def panel(name, known=stations):
        return dashboard.read_dashboard(spark, f"{out}/state", known).where(F.col("panel") == name)

    want = [(str(r["bin"]), float(r["arrivals"])) for r in metrics.wait_histogram(arrivals).collect()]
    assert multiset(rows_of(panel("histogram").select("item", "value"))) == multiset(want)
    smallest = metrics.smallest_waits(arrivals).select("station", "line_name", F.col("seconds") / 60)
    assert multiset(rows_of(panel("next").select("item", "detail", "value"))) == multiset(rows_of(smallest))
    # A station that is added later shows with the arrivals from before.
    name = stations.join(arrivals, "station").first()["station"]
    assert panel("map", stations.where(F.col("station") != name)).where(F.col("item") == name).count() == 0
    assert panel("map").where(F.col("item") == name).agg(F.sum("value")).first()[0] == arrivals.where(F.col("station") == name).count()
    # The state has a row per station and wait, and ten more.
    state = spark.read.parquet(sorted(glob.glob(f"{local(out)}/state/version=*"))[-1])
    assert state.count() == arrivals.select("station", "seconds").distinct().count() + 10
    assert set(GOLD_SCHEMA.names) < set(state.columns)
