"""Wait-time arithmetic, proximity bands and the text the dashboard shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Proximity bands of a map marker: colour and legend text, nearest first.
BAND_COLORS = ("red", "orange", "green")
BAND_LEGENDS = {"red": "< 2 min", "orange": "2-5 min", "green": "> 5 min"}
# Upper bounds (exclusive) of the red and orange bands, in minutes.
RED_BELOW_MINUTES = 2
ORANGE_BELOW_MINUTES = 5
# Marker size: 50 - 2 * minutes, clipped to this range.
MARKER_MIN_SIZE = 10.0
MARKER_MAX_SIZE = 50.0


def minutes(seconds: Column) -> Column:
    """Seconds to minutes as a double."""
    return seconds.cast("double") / F.lit(60.0)


def round1(x: Column) -> Column:
    """Round to one decimal, half to even, the way the dashboard's tables do.

    Scaling by ten and rounding to the nearest even integer: 15 s is 0.25 min
    and shows as 0.2, and 9 s (0.15 min) shows as 0.2, as the dashboard's tables
    have always shown them.
    """
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def marker_size(mins: Column) -> Column:
    """Marker size: larger as the train nears; null stays null."""
    raw = F.lit(MARKER_MAX_SIZE) - F.lit(2.0) * mins
    return F.when(mins.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(MARKER_MIN_SIZE), F.least(F.lit(MARKER_MAX_SIZE), raw)))


def band(mins: Column) -> Column:
    """Proximity band colour: below 2 minutes red, below 5 orange, else green."""
    return (F.when(mins < RED_BELOW_MINUTES, F.lit("red"))
            .when(mins < ORANGE_BELOW_MINUTES, F.lit("orange"))
            .otherwise(F.lit("green")))


def band_legend(color: Column) -> Column:
    """Legend text of a band colour."""
    expr = None
    for name in BAND_COLORS:
        expr = (F.when(color == name, F.lit(BAND_LEGENDS[name])) if expr is None
                else expr.when(color == name, F.lit(BAND_LEGENDS[name])))
    return expr


def decimal_text(x: Column) -> Column:
    """A one-decimal number as its shortest decimal text, never in exponent form."""
    plain = x.cast("string")
    return F.when(F.abs(x) >= F.lit(1e7), x.cast("decimal(38,1)").cast("string")).otherwise(plain)


def wait_label(station: Column, mins: Column) -> Column:
    """Hover text of a marker: the station and its rounded wait."""
    return F.concat(station, F.lit("<br>"), decimal_text(round1(mins)), F.lit(" min"))


def activity_label(station: Column, arrivals: Column) -> Column:
    """Hover text of a heatmap point: the station and its arrivals."""
    return F.concat(station, F.lit("<br>Arrivals: "), arrivals.cast("string"))


def one_decimal_text(x: Column) -> Column:
    """A figure with exactly one decimal and thousands separators, as headlines print it."""
    return F.format_number(x, 1)
