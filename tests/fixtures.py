"""Small hand-made inputs with the edge cases the reports must get right.

All rows are invented for the tests.
"""

from __future__ import annotations

GOLD_DDL = "arrival_id string, line_name string, station string, seconds bigint"
STATIONS_DDL = "station string, lat double, lon double"

# Arrivals after curation (a12, which has no wait, is already dropped).
ARRIVALS = [
    ("a01", "L1", "Alpha", 0),
    ("a02", "L1", "Alpha", 15),
    ("a03", "L1", "Bravo", 119),
    ("a04", "L1", "Bravo", 120),
    ("a05", "L2", "Bravo", 299),
    ("a06", "L2", "Charlie", 300),
    ("a07", "L2", "Charlie", 1200),
    ("a08", "L2", "Charlie", 1800),
    ("a09", "L1", "Delta", 15),
    ("a10", "L1", None, 60),
    ("a02", "L1", "Alpha", 9),
    ("a11", None, "Alpha", 600),
]

STATIONS = [
    ("Alpha", 51.5, -0.25),
    ("Bravo", 51.625, 0.0),
    ("Charlie", 51.75, 0.125),
    ("Echo", 51.375, -0.5),
]


def gold(spark, rows=None):
    return spark.createDataFrame(ARRIVALS if rows is None else rows, GOLD_DDL)


def stations(spark, rows=None):
    return spark.createDataFrame(STATIONS if rows is None else rows, STATIONS_DDL)
