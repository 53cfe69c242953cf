"""Streaming jobs over a folder of tables, each run until the input is processed.

The topic, bronze and gold tables are read as streams from their Parquet files;
each job writes below a fresh folder in the session's checkpoint folder and
returns its result, read back.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from headway.operators.geo import load_stations
from headway.schemas import TOPIC_SCHEMA
from headway.session import fresh_folder
from headway.sources.tables import read_table, table_path
from headway.sources.topic import Topic
from headway.streaming import gold as gold_stream
from headway.streaming import dashboard, hourly, landing, live

TOPIC_NAME = "arrivals_raw"


def topic_of(tables_dir: str) -> Topic:
    """The topic table of a folder, as a Parquet-log topic."""
    return Topic(TOPIC_NAME, log_path=table_path(tables_dir, "topic_messages"))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic from the earliest offset and present every message."""
    out = fresh_folder(spark, "read-topic")
    query = (topic_of(tables_dir).read_stream(spark).writeStream.format("parquet")
             .option("path", f"{out}/messages").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{out}/messages")


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic in a fresh bronze table and return it.

    A run with over 20 rejections has failed, which is reported as a warning: everything
    usable has landed all the same.
    """
    paths = landing.LandingPaths.below(fresh_folder(spark, "landing"))
    try:
        landing.land_bronze(spark, topic_of(tables_dir), paths)
    except landing.LandingBudgetExceeded as failure:
        warnings.warn(f"the landing run failed: {failure}", RuntimeWarning, stacklevel=2)
    return landing.read_bronze(spark, paths)


def refresh_gold_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bronze table into a streaming gold table and return it."""
    paths = gold_stream.GoldStreamPaths.below(fresh_folder(spark, "gold-stream"))
    gold_stream.refresh_gold(spark, table_path(tables_dir, "bronze_files"), paths)
    return gold_stream.read_stream_gold(spark, paths)


def stream_topic_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic straight into gold rows and return them."""
    paths = gold_stream.GoldStreamPaths.below(fresh_folder(spark, "topic-gold-stream"))
    gold_stream.stream_topic_to_gold(spark, topic_of(tables_dir), paths)
    return gold_stream.read_stream_gold(spark, paths)


def _live(spark: SparkSession, tables_dir: str, figure: str) -> DataFrame:
    out = fresh_folder(spark, "live")
    query = live.start_live_figures(spark, table_path(tables_dir, "gold_arrivals"), f"{out}/figures",
                                    f"{out}/checkpoint", catch_up=True)
    query.awaitTermination()
    return live.latest_snapshot(spark, f"{out}/figures", figure)


def live_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station count, sum and minimum of waits over the gold stream."""
    return _live(spark, tables_dir, "station_stats")


def live_headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over the gold stream."""
    return _live(spark, tables_dir, "headline_metrics")


def live_busiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest stations over the gold stream."""
    return _live(spark, tables_dir, "busiest_stations")


def live_shortest_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the shortest mean wait over the gold stream."""
    return _live(spark, tables_dir, "shortest_waits")


def hourly_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions and mean wait per hour and line, from the topic as a stream; each message counts once."""
    out = fresh_folder(spark, "hourly-service")
    hourly.start_hourly_service(spark, topic_of(tables_dir), f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return hourly.hourly_service(spark, f"{out}/totals")


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel of the dashboard over the gold stream, all from the same refresh."""
    out = fresh_folder(spark, "dashboard")
    dashboard.start_dashboard(spark, table_path(tables_dir, "gold_arrivals"), f"{out}/state", f"{out}/checkpoint", catch_up=True).awaitTermination()
    return dashboard.read_dashboard(spark, f"{out}/state", load_stations(read_table(spark, tables_dir, "stations")))
