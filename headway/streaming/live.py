"""Live dashboard figures kept current over the gold stream.

A streaming aggregate keeps count, sum and minimum of the waits per station
(the null station included) in complete output mode.  Its state holds one row
per distinct station spelling, never the arrivals themselves.  Exact distinct counts are not allowed on a stream,
but the number of non-null station keys in that table is exactly the distinct
station count.

A refresh replaces that one table; the headline figures and rankings are derived from it
when they are read, so they always show the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import waits
from headway.schemas import GOLD_SCHEMA
from headway.sources.tables import stream_source_path
from headway.streaming.batches import Versions, start_batches

DEFAULT_REFRESH_SECONDS = 10
MIN_REFRESH_SECONDS, MAX_REFRESH_SECONDS = 5, 60
TOP_K = 10
STATION_STATS = "station_stats"


def station_stats(gold: DataFrame) -> DataFrame:
    """Count, sum and minimum of waits per station value, the null station included."""
    return gold.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("sum_seconds"),
        F.min("seconds").alias("min_seconds"))


def headline_from_stats(stats: DataFrame) -> DataFrame:
    """The headline figures from the per-station table."""
    return stats.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("arrivals"),
        (F.try_divide(F.sum("sum_seconds").cast("double"), F.sum("n").cast("double")) / F.lit(60.0))
        .alias("avg_minutes"),
        F.count("station").alias("stations"),
        waits.minutes(F.min("min_seconds")).alias("next_minutes"))


def busiest_from_stats(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest non-null stations from the per-station table."""
    return (stats.filter(F.col("station").isNotNull())
            .select("station", F.col("n").alias("arrivals"))
            .orderBy(F.col("arrivals").desc(), F.col("station").asc()).limit(k))


def shortest_from_stats(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` non-null stations with the shortest mean wait from the per-station table."""
    mean = F.col("sum_seconds").cast("double") / F.col("n") / F.lit(60.0)
    return (stats.filter(F.col("station").isNotNull())
            .select("station", mean.alias("_avg"))
            .orderBy(F.col("_avg").asc(), F.col("station").asc()).limit(k)
            .select("station", waits.round1(F.col("_avg")).alias("avg_minutes")))


FIGURES = {STATION_STATS: lambda stats: stats, "headline_metrics": headline_from_stats,
           "busiest_stations": busiest_from_stats, "shortest_waits": shortest_from_stats}


def check_refresh(seconds: int) -> int:
    if not MIN_REFRESH_SECONDS <= seconds <= MAX_REFRESH_SECONDS:
        raise ValueError(f"refresh interval must be {MIN_REFRESH_SECONDS} to {MAX_REFRESH_SECONDS} s, got {seconds}")
    return seconds


def start_live_figures(spark: SparkSession, gold_path: str, output: str, checkpoint: str,
                       refresh_seconds: int = DEFAULT_REFRESH_SECONDS, catch_up: bool = False):
    """Start the live figures over a gold folder or file; returns the running query.

    The query refreshes every ``refresh_seconds`` (5 to 60).  With ``catch_up``
    it instead processes what is present now and stops, which suits a one-off
    rebuild of the figures after a restart.
    """
    check_refresh(refresh_seconds)
    stream = spark.readStream.schema(GOLD_SCHEMA).parquet(stream_source_path(gold_path, spark))
    return start_batches(station_stats(stream), Versions(f"{output}/{STATION_STATS}").save, checkpoint,
                         None if catch_up else refresh_seconds, mode="complete")


def latest_snapshot(spark: SparkSession, output: str, figure: str) -> DataFrame:
    """One figure, from the most recent refresh.

    Reading it after its files were replaced, several refreshes later, is an error.
    """
    stats = Versions(f"{output}/{STATION_STATS}").read(spark)
    if stats is None:
        raise FileNotFoundError(f"no refresh has been written below {output}")
    return FIGURES[figure](stats)
