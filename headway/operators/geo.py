"""Map operators: join arrivals to station coordinates and build markers.

The station dimension is validated before use: a null or repeated name would
silently drop or multiply arrivals, so it fails the job instead.

Names compare exactly: case, white space, accents and apostrophes matter.
Reports that end in per-station counts aggregate the arrivals first and join
the small aggregate, so the join never sees the full arrival table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions import waits


class StationDimensionError(ValueError):
    """The station dimension has a null or repeated name."""


def load_stations(stations: DataFrame) -> DataFrame:
    """Validate the station dimension and return it.

    Runs one aggregate over the dimension.  Raises :class:`StationDimensionError`
    when a name is null or occurs more than once.
    """
    dim = stations.select("station", "lat", "lon")
    check = dim.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("station").isNull()).alias("nulls"),
                    F.count_distinct("station").alias("names")).first()
    if check["nulls"]:
        raise StationDimensionError(f"station dimension has {check['nulls']} null name(s)")
    if check["names"] != check["rows"]:
        raise StationDimensionError(
            f"station dimension repeats names: {check['rows']} rows, {check['names']} distinct names")
    return dim


def with_coordinates(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Every gold row with ``minutes`` and its station's ``lat`` and ``lon`` (null if unknown)."""
    dim = stations.select(F.col("station").alias("_station"), "lat", "lon")
    joined = gold.join(dim, gold["station"] == dim["_station"], "left")
    return joined.select("arrival_id", "line_name", "station", "seconds",
                         waits.minutes(F.col("seconds")).alias("minutes"), "lat", "lon")


def located_arrivals(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Gold rows whose station has coordinates (the planner turns this into an inner join)."""
    return with_coordinates(gold, stations).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def map_markers(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """One marker per located arrival: size grows as the train nears; colour by band."""
    located = located_arrivals(gold, stations)
    m = F.col("minutes")
    color = waits.band(m)
    return located.select("arrival_id", "station", "lat", "lon", "minutes",
                          waits.marker_size(m).alias("size"), color.alias("color"),
                          waits.band_legend(color).alias("legend"))


def band_markers(gold: DataFrame, stations: DataFrame, band: str) -> DataFrame:
    """The markers of one band ('red', 'orange' or 'green'); other values give no rows."""
    return map_markers(gold, stations).filter(F.col("color") == F.lit(band))


def marker_labels(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Hover text per located arrival: the station and its wait rounded to one decimal."""
    located = located_arrivals(gold, stations)
    return located.select("arrival_id", "station",
                          waits.wait_label(F.col("station"), F.col("minutes")).alias("label"))


def _known(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("station").alias("_station"), "lat", "lon")


def station_activity(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Heatmap weights: located arrivals per station, with coordinates and hover text."""
    per_station = (gold.filter(F.col("station").isNotNull())
                   .groupBy("station").agg(F.count(F.lit(1)).alias("arrivals")))
    dim = _known(stations)
    joined = per_station.join(dim, per_station["station"] == dim["_station"], "inner").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return joined.select("station", "lat", "lon", "arrivals",
                         waits.activity_label(F.col("station"), F.col("arrivals")).alias("label"))


def band_counts(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Located arrivals per proximity band; bands without rows give no row."""
    per_station_band = (gold.filter(F.col("station").isNotNull())
                        .groupBy("station", waits.band(waits.minutes(F.col("seconds"))).alias("color"))
                        .agg(F.count(F.lit(1)).alias("n")))
    dim = _known(stations)
    located = per_station_band.join(dim, per_station_band["station"] == dim["_station"], "inner").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy("color").agg(F.sum("n").cast("bigint").alias("arrivals"))


def unlocated_stations(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Station spellings in gold with no exactly equal dimension name, with their arrivals."""
    per_station = (gold.filter(F.col("station").isNotNull())
                   .groupBy("station").agg(F.count(F.lit(1)).alias("arrivals")))
    dim = _known(stations)
    return per_station.join(dim, per_station["station"] == dim["_station"], "left_anti").select(
        "station", "arrivals")


def station_wait_report(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: arrivals, mean and shortest wait, coordinates and arrivals per band."""
    m = waits.minutes(F.col("seconds"))
    color = waits.band(m)
    per_station = (gold.filter(F.col("station").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("seconds").alias("_sum"),
        F.min("seconds").alias("_min"),
        F.count_if(color == "red").alias("red"),
        F.count_if(color == "orange").alias("orange"),
        F.count_if(color == "green").alias("green")))
    dim = _known(stations)
    joined = per_station.join(dim, per_station["station"] == dim["_station"], "left")
    return joined.select(
        "station", "arrivals",
        (F.col("_sum").cast("double") / F.col("arrivals") / F.lit(60.0)).alias("avg_minutes"),
        waits.minutes(F.col("_min")).alias("next_minutes"),
        "lat", "lon",
        F.col("red").cast("bigint").alias("red"),
        F.col("orange").cast("bigint").alias("orange"),
        F.col("green").cast("bigint").alias("green"))


# Suffix every full station name carries; dirty spellings sometimes drop it.
STATION_SUFFIX = "Underground Station"
# Collation that compares names ignoring case and Unicode composition
# (a decomposed accent equals the composed one).
MATCH_COLLATION = "UNICODE_CI"


def spelling_key(name) -> F.Column:
    """A name reduced for matching: curly apostrophes straightened, runs of white
    space squeezed, ends trimmed, the station suffix dropped, compared without
    case or composition differences."""
    straight = F.regexp_replace(name, "’", "'")
    squeezed = F.trim(F.regexp_replace(straight, r"\s+", " "))
    bare = F.regexp_replace(squeezed, r"(?i)\s*" + STATION_SUFFIX.replace(" ", r"\s+") + "$", "")
    return F.collate(bare, MATCH_COLLATION)


def station_spelling_matches(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Unlocated station spellings with the dimension station they name, where one does.

    Each spelling that matches no dimension name exactly is reduced by
    :func:`spelling_key` and matched against the reduced dimension names, so a
    map could place its arrivals.  Spellings are aggregated before the match, so
    only one row per distinct spelling meets the dimension.  A spelling that
    matches nothing keeps null in ``matched_station``; one that matches two
    dimension names appears once for each.
    """
    unlocated = unlocated_stations(gold, stations)
    dim = stations.select(F.col("station").alias("matched_station"), "lat", "lon")
    keyed_dim = dim.withColumn("_key", spelling_key(F.col("matched_station")))
    keyed = unlocated.withColumn("_key", spelling_key(F.col("station")))
    matched = keyed.join(keyed_dim, "_key", "left")
    return matched.select("station", "arrivals", "matched_station", "lat", "lon")
