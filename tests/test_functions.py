"""Column expressions: rounding, bands, sizes, labels, stamps and names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from headway.functions import waits
from tests.conftest import rows_of


def _values(spark, values, ddl="x double"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_round1_matches_table_rounding(spark):
    seconds = list(range(-100, 3601))
    df = _values(spark, seconds, "s long")
    got = [r for (r,) in rows_of(df.select(waits.round1(waits.minutes(F.col("s")))))]
    # Scale by ten, round half to even, scale back: 15 s is 0.25 min and gives 0.2.
    want = [round(s / 60 * 10) / 10 for s in seconds]
    assert got == want
    assert got[seconds.index(15)] == 0.2


def test_decimal_text(spark):
    df = _values(spark, [0.2, 2.0, 10.0, -0.5, 0.0, 12345678.9, -0.0])
    got = [t for (t,) in rows_of(df.select(waits.decimal_text(F.col("x"))))]
    assert got == ["0.2", "2.0", "10.0", "-0.5", "0.0", "12345678.9", "-0.0"]


def test_bands_and_legends(spark):
    df = _values(spark, [-1.0, 0.0, 1.99, 2.0, 4.99, 5.0, 60.0])
    got = rows_of(df.select(waits.band(F.col("x")), waits.band_legend(waits.band(F.col("x")))))
    assert [c for c, _ in got] == ["red", "red", "red", "orange", "orange", "green", "green"]
    assert dict(got) == {"red": "< 2 min", "orange": "2-5 min", "green": "> 5 min"}


def test_marker_size(spark):
    df = _values(spark, [-3.0, 0.0, 0.25, 10.0, 20.0, 30.0, None])
    got = [s for (s,) in rows_of(df.select(waits.marker_size(F.col("x"))))]
    assert got == [50.0, 50.0, 49.5, 30.0, 10.0, 10.0, None]


def test_headline_number_text(spark):
    df = _values(spark, [6.25, 6.35, 1234.56, -1.283333])
    got = [t for (t,) in rows_of(df.select(waits.one_decimal_text(F.col("x"))))]
    assert got == ["6.2", "6.3", "1,234.6", "-1.3"]


def test_stream_source_path(tmp_path):
    from headway.sources.tables import stream_source_path
    table = tmp_path / "gold.parquet"
    table.write_bytes(b"")
    folder = tmp_path / "bronze"
    folder.mkdir()
    assert stream_source_path(str(table)) == str(table)[:-1] + "[t]"
    assert stream_source_path("file://" + str(table)) == "file://" + str(table)[:-1] + "[t]"
    assert stream_source_path(str(folder) + "/") == str(folder)
    # A made-up object-store address: remote paths are taken to be folders.
    assert stream_source_path("s3a://bucket/tables/gold_arrivals") == "s3a://bucket/tables/gold_arrivals"
