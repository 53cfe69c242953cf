"""Dashboard reports over the gold table and the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import geo, metrics
from headway.sources.tables import read_table


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_arrivals")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.load_stations(read_table(spark, tables_dir, "stations"))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, mean wait, distinct stations and the next train's wait."""
    return metrics.headline_metrics(_gold(spark, tables_dir))


def headline_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures as the dashboard prints them."""
    return metrics.headline_text(_gold(spark, tables_dir))


def station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per station."""
    return metrics.station_counts(_gold(spark, tables_dir))


def station_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean wait per station."""
    return metrics.station_waits(_gold(spark, tables_dir))


def line_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, waits and stations served per line."""
    return metrics.line_activity(_gold(spark, tables_dir))


def busiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest stations."""
    return metrics.busiest_stations(_gold(spark, tables_dir))


def next_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest recorded waits."""
    return metrics.next_arrivals(_gold(spark, tables_dir))


def shortest_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the shortest mean wait."""
    return metrics.shortest_waits(_gold(spark, tables_dir))


def wait_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait distribution in 30 equal bins."""
    return metrics.wait_histogram(_gold(spark, tables_dir))


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten gold rows."""
    return metrics.preview(_gold(spark, tables_dir))


def gold_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether gold holds any row."""
    return metrics.has_rows(_gold(spark, tables_dir))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold's row count with a ten-row preview."""
    return metrics.analysis_report(_gold(spark, tables_dir))


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated station dimension."""
    return _stations(spark, tables_dir)


def with_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with minutes and coordinates."""
    return geo.with_coordinates(_gold(spark, tables_dir), _stations(spark, tables_dir))


def located_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose station has coordinates."""
    return geo.located_arrivals(_gold(spark, tables_dir), _stations(spark, tables_dir))


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map marker per located arrival."""
    return geo.map_markers(_gold(spark, tables_dir), _stations(spark, tables_dir))


def band_markers(spark: SparkSession, tables_dir: str, band: str = "red") -> DataFrame:
    """The markers of one proximity band (red by default: trains under two minutes away)."""
    return geo.band_markers(_gold(spark, tables_dir), _stations(spark, tables_dir), band)


def marker_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover text per located arrival."""
    return geo.marker_labels(_gold(spark, tables_dir), _stations(spark, tables_dir))


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap weights per located station."""
    return geo.station_activity(_gold(spark, tables_dir), _stations(spark, tables_dir))


def band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located arrivals per proximity band."""
    return geo.band_counts(_gold(spark, tables_dir), _stations(spark, tables_dir))


def unlocated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold station spellings missing from the dimension."""
    return geo.unlocated_stations(_gold(spark, tables_dir), _stations(spark, tables_dir))


def station_wait_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station arrivals, waits, coordinates and band counts."""
    return geo.station_wait_report(_gold(spark, tables_dir), _stations(spark, tables_dir))


def station_spelling_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlocated spellings with the dimension station they name after normalising."""
    return geo.station_spelling_matches(_gold(spark, tables_dir), _stations(spark, tables_dir))
