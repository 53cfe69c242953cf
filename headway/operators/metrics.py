"""Dashboard figures over the gold table: headlines, rankings, histogram, previews.

Gold keeps one row per prediction per poll and is never deduplicated, so every
figure counts duplicates.  Per-station figures leave out the null station, and
names compare exactly.  Means are ``sum(seconds) / rows / 60`` so they do not
depend on summation order.  Aggregations combine partially on the map side, so a
station holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import waits

TOP_K = 10
HISTOGRAM_BINS = 30
PREVIEW_ROWS = 10


def _mean_minutes(sum_col, count_col) -> F.Column:
    return sum_col.cast("double") / count_col / F.lit(60.0)


def headline_metrics(gold: DataFrame) -> DataFrame:
    """One row: arrivals, mean wait, distinct stations and the shortest wait.

    An empty table gives 0, null, 0, null.
    """
    return gold.agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.try_divide(F.sum("seconds").cast("double"), F.count(F.lit(1)).cast("double")).alias("_mean_s"),
        F.count_distinct("station").alias("stations"),
        F.min("seconds").alias("_min"),
    ).select("arrivals", (F.col("_mean_s") / F.lit(60.0)).alias("avg_minutes"),
             "stations", waits.minutes(F.col("_min")).alias("next_minutes"))


def headline_text(gold: DataFrame) -> DataFrame:
    """The headline figures as text, plus the record count with thousands separators.

    An empty table gives no row.
    """
    h = headline_metrics(gold).filter(F.col("arrivals") > 0)
    return h.select(
        F.concat(waits.one_decimal_text(F.col("avg_minutes")), F.lit(" min")).alias("avg_wait"),
        F.col("arrivals").cast("string").alias("arrivals"),
        F.col("stations").cast("string").alias("stations"),
        F.concat(waits.one_decimal_text(F.col("next_minutes")), F.lit(" min")).alias("next_train"),
        F.format_number(F.col("arrivals"), 0).alias("records"))


def station_counts(gold: DataFrame) -> DataFrame:
    """Arrivals per non-null station, located or not."""
    return gold.filter(F.col("station").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("arrivals"))


def station_waits(gold: DataFrame) -> DataFrame:
    """Unrounded mean wait in minutes per non-null station."""
    agg = gold.filter(F.col("station").isNotNull()).groupBy("station").agg(
        F.sum("seconds").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return agg.select("station", _mean_minutes(F.col("_sum"), F.col("_n")).alias("avg_minutes"))


def line_activity(gold: DataFrame) -> DataFrame:
    """Per non-null line: arrivals, unrounded mean wait, shortest wait and distinct stations."""
    return gold.filter(F.col("line_name").isNotNull()).groupBy("line_name").agg(
        F.count(F.lit(1)).alias("arrivals"),
        _mean_minutes(F.sum("seconds"), F.count(F.lit(1))).alias("avg_minutes"),
        waits.minutes(F.min("seconds")).alias("next_minutes"),
        F.count_distinct("station").alias("stations"))


def busiest_stations(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the most arrivals; ties by station name."""
    return station_counts(gold).orderBy(F.col("arrivals").desc(), F.col("station").asc()).limit(k)


def smallest_waits(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` gold rows with the smallest waits; ties by arrival, station and line, nulls last."""
    return gold.orderBy(F.col("seconds").asc(), F.col("arrival_id").asc_nulls_last(),
                        F.col("station").asc_nulls_last(), F.col("line_name").asc_nulls_last()).limit(k)


def next_arrivals(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` smallest waits ever recorded, with station, line and rounded minutes."""
    return smallest_waits(gold, k).select("station", "line_name", waits.round1(waits.minutes(F.col("seconds"))).alias("minutes"))


def shortest_waits(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the shortest mean wait, ranked on the unrounded mean."""
    top = station_waits(gold).orderBy(F.col("avg_minutes").asc(), F.col("station").asc()).limit(k)
    return top.select("station", waits.round1(F.col("avg_minutes")).alias("avg_minutes"))


def wait_histogram(gold: DataFrame, bins: int = HISTOGRAM_BINS, arrivals: Column | None = None) -> DataFrame:
    """Waits in ``bins`` equal bins from the smallest to the largest wait.

    The range is found with one global aggregate; its two numbers then become
    literals of the binning pass, which counts per bin with a map-side combine.
    Empty bins and an empty table give no rows.  ``arrivals`` is the aggregate that counts, for
    tables whose rows stand for several arrivals.
    """
    bounds = gold.agg(F.min("seconds").alias("lo"), F.max("seconds").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return gold.sparkSession.createDataFrame(
            [], "bin int, lo_minutes double, hi_minutes double, arrivals bigint")
    span = hi - lo
    if span > 0:
        # Whole decimals, so that the widest range of waits is exact too.
        offset = f"(CAST(seconds AS decimal(19, 0)) - ({lo}BD)) * {bins}BD"
        bin_col = F.least(F.lit(bins - 1), F.expr(f"({offset}) div {span}BD").cast("int"))
    else:
        bin_col = F.lit(0)
    counted = gold.groupBy(bin_col.cast("int").alias("bin")).agg((F.count(F.lit(1)) if arrivals is None else arrivals).alias("arrivals"))
    b = F.col("bin").cast("double")
    lo_d, span_d = F.lit(float(lo)), F.lit(float(span))
    return counted.select(
        "bin",
        ((lo_d + b * span_d / F.lit(float(bins))) / F.lit(60.0)).alias("lo_minutes"),
        ((lo_d + (b + F.lit(1.0)) * span_d / F.lit(float(bins))) / F.lit(60.0)).alias("hi_minutes"),
        "arrivals")


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows in no particular order."""
    return df.limit(n)


def has_rows(df: DataFrame) -> DataFrame:
    """One row: whether the input holds any row.  Reads at most one row."""
    return df.select(F.lit(1).alias("_one")).limit(1).agg(
        (F.count(F.lit(1)) > 0).alias("has_rows"))


def analysis_report(gold: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` gold rows, each carrying the table's row count ``arrivals``."""
    total = gold.count()
    return gold.limit(n).select(F.lit(total).cast("bigint").alias("arrivals"),
                                "arrival_id", "line_name", "station", "seconds")
