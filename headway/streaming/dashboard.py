"""The whole dashboard kept current over the gold stream, all panels from the same state.

The state is one small table: how many arrivals each station has of every wait in whole
seconds, and the arrivals with the smallest waits.  Every micro-batch adds its own
and writes a new version.  All panels are derived from one version when they are read, with the
stations table as it is then, so a station added later shows with all its arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import waits
from headway.operators import metrics
from headway.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from headway.sources.tables import stream_source_path
from headway.streaming import live
from headway.streaming.batches import Versions, start_batches

PANEL_SCHEMA = "panel string, item string, detail string, lat double, lon double, value double"


def add_arrivals(state: DataFrame, k: int = metrics.TOP_K) -> DataFrame:
    """Sum up a state table, or the union of several.

    Rows with ``n`` count arrivals per station and wait; of those without, single
    arrivals, the ``k`` smallest waits stay.
    """
    counts = state.where("n IS NOT NULL").groupBy("station", "seconds").agg(F.sum("n").alias("n"))
    return metrics.smallest_waits(state.where("n IS NULL"), k).unionByName(counts, allowMissingColumns=True)


def _as_state(gold: DataFrame) -> DataFrame:
    """Gold rows as state rows: each one for the counts and one for the smallest waits."""
    rows = gold.select(*GOLD_COLUMNS)
    return rows.withColumn("n", F.lit(None).cast("bigint")).unionByName(
        rows.select("station", "seconds", F.lit(1).cast("bigint").alias("n")), allowMissingColumns=True)


def start_dashboard(spark: SparkSession, gold_path: str, output: str, checkpoint: str,
                    refresh_seconds: int = live.DEFAULT_REFRESH_SECONDS, catch_up: bool = False):
    """Keep the dashboard's state below ``output`` current; returns the running query.

    It refreshes every ``refresh_seconds`` (5 to 60), or with ``catch_up`` takes what is there and ends.
    """
    live.check_refresh(refresh_seconds)
    versions = Versions(output)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        before, new = versions.read(spark, before=batch_id), add_arrivals(_as_state(batch))
        versions.save(new if before is None else add_arrivals(new.unionByName(before)), batch_id)

    gold = spark.readStream.schema(GOLD_SCHEMA).parquet(stream_source_path(gold_path, spark))
    return start_batches(gold, refresh, checkpoint, None if catch_up else refresh_seconds)


def _panel(name: str, rows: DataFrame, item: Column, value: Column, **more: Column) -> DataFrame:
    columns = {"detail": F.lit(None), "lat": F.lit(None), "lon": F.lit(None)} | more
    return rows.select(F.lit(name).alias("panel"), item.cast("string").alias("item"), columns["detail"].cast("string").alias("detail"),
                       *[columns[c].cast("double").alias(c) for c in ("lat", "lon")], value.cast("double").alias("value"))


def read_dashboard(spark: SparkSession, output: str, stations: DataFrame) -> DataFrame:
    """Every dashboard entry of the newest refresh: panel, item, detail, lat, lon, value.

    Panels are ``headline``, ``histogram``, ``busiest``, ``shortest``, ``next`` and ``map``, as the reports of
    these names give them, with unrounded minutes.  Without arrivals there are no rows.
    """
    state = Versions(output).read(spark)
    if state is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    counts = state.where("n IS NOT NULL")
    stats = counts.groupBy("station").agg(F.sum("n").alias("n"), F.sum(F.col("seconds") * F.col("n")).alias("sum_seconds"),
                                          F.min("seconds").alias("min_seconds"))
    headline = live.headline_from_stats(stats).where("arrivals > 0").select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in ("arrivals", "avg_minutes", "stations", "next_minutes")])))
    mean = F.col("sum_seconds").cast("double") / F.col("n") / 60
    shortest = stats.where("station IS NOT NULL").select("station", mean.alias("mean")).orderBy("mean", "station").limit(metrics.TOP_K)
    located = counts.join(stations.select("station", "lat", "lon").dropna(), "station")
    markers = located.groupBy("station", waits.band(waits.minutes(F.col("seconds"))).alias("color"), "lat", "lon").agg(F.sum("n").alias("n"))
    station, value = F.col("station"), F.col("value")
    panels = [
        _panel("headline", headline, F.col("item"), value),
        _panel("histogram", metrics.wait_histogram(counts, arrivals=F.sum("n")), F.col("bin"), F.col("arrivals")),
        _panel("busiest", live.busiest_from_stats(stats), station, F.col("arrivals")),
        _panel("shortest", shortest, station, F.col("mean")),
        _panel("next", state.where("n IS NULL"), station, waits.minutes(F.col("seconds")), detail=F.col("line_name")),
        _panel("map", markers, station, F.col("n"), detail=F.col("color"), lat=F.col("lat"), lon=F.col("lon")),
    ]
    dashboard = panels[0]
    for panel in panels[1:]:
        dashboard = dashboard.unionByName(panel)
    return dashboard
