"""Physical plans: broadcast joins, top-k, pruned scans, one JSON parse, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from headway.operators import messages, records
from headway.plans import dashboard, raw


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_coordinates_join_is_broadcast(spark, small_tables):
    plan = plan_text(dashboard.with_coordinates(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rankings_are_top_k(spark, small_tables):
    for job in (dashboard.shortest_waits, dashboard.busiest_stations, dashboard.next_arrivals):
        plan = plan_text(job(spark, small_tables))
        assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = plan_text(dashboard.station_waits(spark, small_tables))
    assert "ReadSchema: struct<station:string,seconds:bigint>" in plan
    assert "PushedFilters: [IsNotNull(station)]" in plan


def test_per_station_reports_aggregate_before_the_join(spark, small_tables):
    plan = plan_text(dashboard.band_counts(spark, small_tables))
    tree = plan.split("\n\n")[0]
    join_at = tree.index("BroadcastHashJoin")
    # The tree prints parents first: an aggregate above the join and one below it.
    assert "HashAggregate" in tree[:join_at] and "HashAggregate" in tree[join_at:]


@pytest.mark.parametrize("build", [
    lambda spark, d: messages.curate_messages(spark.read.parquet(os.path.join(d, "topic_messages.parquet"))),
    lambda spark, d: messages.rejected_messages(
        messages.classify_messages(spark.read.parquet(os.path.join(d, "topic_messages.parquet")))),
    lambda spark, d: records.gold_of(records.curate_with_outcome(
        spark.read.parquet(os.path.join(d, "bronze_files.parquet")))),
])
def test_each_value_is_parsed_once(spark, small_tables, build):
    assert plan_text(build(spark, small_tables)).count("parseJson") == 1


def test_no_python_in_the_operators(spark, small_tables):
    jobs = [dashboard.map_markers, dashboard.station_wait_report, raw.decode_messages, raw.payload_profile,
            raw.stamp_records, raw.producer_run_counts, raw.layer_inventory]
    for job in jobs:
        plan = plan_text(job(spark, small_tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["explode_feed", "stamp_records", "producer_run_counts", "split_responses",
                                  "payload_profile", "json_record_scan", "decode_messages", "consumer_run_counts",
                                  "message_preview", "feed_health", "rejected_responses", "curation_quarantine"])
def test_raw_reports_parse_once(spark, small_tables, name):
    assert plan_text(getattr(raw, name)(spark, small_tables)).count("parseJson") == 1
