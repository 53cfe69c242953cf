"""Dashboard figures on a small fixture with ties, band edges, nulls and rounding cases."""

from __future__ import annotations

from collections import Counter

import pytest

from headway.operators import geo, metrics
from headway.plans import dashboard
from tests import fixtures
from tests.conftest import rows_of


def test_headline_metrics(spark):
    (row,) = rows_of(metrics.headline_metrics(fixtures.gold(spark)))
    arrivals, avg_minutes, stations, next_minutes = row
    assert arrivals == 12
    assert stations == 4
    assert avg_minutes == pytest.approx(4537 / 12 / 60)
    assert round(avg_minutes, 1) == 6.3
    assert next_minutes == 0.0


def test_headline_text(spark):
    (row,) = rows_of(metrics.headline_text(fixtures.gold(spark)))
    assert row == ("6.3 min", "12", "4", "0.0 min", "12")


def test_empty_gold(spark):
    empty = fixtures.gold(spark, [])
    assert rows_of(metrics.headline_metrics(empty)) == [(0, None, 0, None)]
    assert rows_of(metrics.headline_text(empty)) == []
    assert rows_of(metrics.has_rows(empty)) == [(False,)]
    assert rows_of(metrics.wait_histogram(empty)) == []
    assert rows_of(metrics.busiest_stations(empty)) == []


def test_busiest_stations(spark):
    got = rows_of(metrics.busiest_stations(fixtures.gold(spark)))
    assert got == [("Alpha", 4), ("Bravo", 3), ("Charlie", 3), ("Delta", 1)]


def test_next_arrivals(spark):
    got = rows_of(metrics.next_arrivals(fixtures.gold(spark)))
    assert [r[2] for r in got] == [0.0, 0.2, 0.2, 0.2, 1.0, 2.0, 2.0, 5.0, 5.0, 10.0]
    assert got[4] == (None, "L1", 1.0)


def test_shortest_waits(spark):
    got = rows_of(metrics.shortest_waits(fixtures.gold(spark)))
    assert got == [("Delta", 0.2), ("Alpha", 2.6), ("Bravo", 3.0), ("Charlie", 18.3)]


def test_rank_uses_unrounded_mean(spark):
    # Both round to 0.2 min; B's true mean (13 s) is below A's (14 s).
    rows = [("1", "L", "A", 14), ("2", "L", "B", 13)]
    got = rows_of(metrics.shortest_waits(fixtures.gold(spark, rows)))
    assert got == [("B", 0.2), ("A", 0.2)]


def test_wait_histogram(spark):
    got = sorted((b, n) for b, _, _, n in rows_of(metrics.wait_histogram(fixtures.gold(spark))))
    assert got == [(0, 4), (1, 2), (2, 1), (4, 1), (5, 1), (10, 1), (20, 1), (29, 1)]


def test_wait_histogram_single_value(spark):
    rows = [("1", "L", "A", 42), ("2", "L", "B", 42)]
    got = rows_of(metrics.wait_histogram(fixtures.gold(spark, rows)))
    assert got == [(0, 0.7, 0.7, 2)]


def test_station_activity_and_bands(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    activity = sorted((s, n) for s, _, _, n, _ in rows_of(geo.station_activity(fixtures.gold(spark), dim)))
    assert activity == [("Alpha", 4), ("Bravo", 3), ("Charlie", 3)]
    bands = dict(rows_of(geo.band_counts(fixtures.gold(spark), dim)))
    assert bands == {"red": 4, "orange": 2, "green": 4}


def test_marker_sizes(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    markers = rows_of(geo.map_markers(fixtures.gold(spark), dim))
    sizes = sorted((round(r[5], 1) for r in markers), reverse=True)
    assert sizes == [50.0, 49.7, 49.5, 46.0, 46.0, 40.0, 40.0, 30.0, 10.0, 10.0]
    assert len(markers) == 10


def test_negative_wait_is_red_and_largest(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    rows = [("n1", "L", "Alpha", -30)]
    (m,) = rows_of(geo.map_markers(fixtures.gold(spark, rows), dim))
    assert m[5] == 50.0 and m[6] == "red" and m[7] == "< 2 min"


def test_band_edges(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    rows = [("e1", "L", "Alpha", 119), ("e2", "L", "Alpha", 120), ("e3", "L", "Alpha", 299),
            ("e4", "L", "Alpha", 300)]
    colors = [r[6] for r in sorted(rows_of(geo.map_markers(fixtures.gold(spark, rows), dim)))]
    assert colors == ["red", "orange", "orange", "green"]


def test_marker_labels(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    labels = dict((a, label) for a, _, label in rows_of(geo.marker_labels(
        fixtures.gold(spark, [("x", "L", "Alpha", 15), ("y", "L", "Bravo", 1200), ("z", "L", "Alpha", -30)]),
        dim)))
    assert labels == {"x": "Alpha<br>0.2 min", "y": "Bravo<br>20.0 min", "z": "Alpha<br>-0.5 min"}


def test_with_coordinates_keeps_rows(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    rows = rows_of(geo.with_coordinates(fixtures.gold(spark), dim))
    assert len(rows) == 12
    delta = [r for r in rows if r[2] == "Delta"]
    assert delta[0][5] is None and delta[0][6] is None


def test_exact_name_match(spark):
    dim = geo.load_stations(fixtures.stations(spark, [("St. Paul's", 51.5, -0.1)]))
    rows = [("1", "L", "St. Paul's", 60), ("2", "L", "st. paul's", 60), ("3", "L", "St. Paul’s", 60),
            ("4", "L", "St. Paul's ", 60)]
    located = rows_of(geo.located_arrivals(fixtures.gold(spark, rows), dim))
    assert [r[0] for r in located] == ["1"]
    unlocated = sorted(rows_of(geo.unlocated_stations(fixtures.gold(spark, rows), dim)))
    assert [s for s, _ in unlocated] == sorted(["st. paul's", "St. Paul’s", "St. Paul's "])


def test_duplicate_station_rejected(spark):
    with pytest.raises(geo.StationDimensionError):
        geo.load_stations(fixtures.stations(spark, fixtures.STATIONS + [("Alpha", 1.0, 1.0)]))


def test_null_station_rejected(spark):
    with pytest.raises(geo.StationDimensionError):
        geo.load_stations(fixtures.stations(spark, fixtures.STATIONS + [(None, 1.0, 1.0)]))


def test_station_wait_report(spark):
    dim = geo.load_stations(fixtures.stations(spark))
    report = {r[0]: r for r in rows_of(geo.station_wait_report(fixtures.gold(spark), dim))}
    assert set(report) == {"Alpha", "Bravo", "Charlie", "Delta"}
    alpha = report["Alpha"]
    assert alpha[1] == 4 and alpha[3] == 0.0 and alpha[4] == 51.5
    assert alpha[6:] == (3, 0, 1)
    assert report["Delta"][4] is None


def test_station_spelling_matches(spark):
    import unicodedata
    dim = geo.load_stations(fixtures.stations(spark, [
        ("St. Paul's Underground Station", 51.5, -0.1), ("Château Row Underground Station", 51.6, -0.2)]))
    # Made-up dirty spellings of the two stations, plus junk.
    spellings = ["st. paul's underground station", "St. Paul’s Underground Station",
                 "St.  Paul's Underground Station ", "St. Paul's",
                 unicodedata.normalize("NFD", "Château Row Underground Station"), "zzzz"]
    rows = [(str(i), "L", s, 60) for i, s in enumerate(spellings)] + [("x", "L", "St. Paul's Underground Station", 1)]
    got = {s: m for s, n, m, _, _ in rows_of(geo.station_spelling_matches(fixtures.gold(spark, rows), dim))}
    assert got == {spellings[0]: "St. Paul's Underground Station", spellings[1]: "St. Paul's Underground Station",
                   spellings[2]: "St. Paul's Underground Station", spellings[3]: "St. Paul's Underground Station",
                   spellings[4]: "Château Row Underground Station", "zzzz": None}


def _is_sub_multiset(part, whole):
    need, have = Counter(part), Counter(whole)
    return all(have[k] >= n for k, n in need.items())


def test_preview_and_analysis_report(spark, odd_tables):
    gold = spark.read.parquet(f"{odd_tables}/gold_arrivals.parquet")
    all_rows = rows_of(gold)
    preview = rows_of(dashboard.gold_preview(spark, odd_tables))
    assert len(preview) == 10 and _is_sub_multiset(preview, all_rows)
    report = rows_of(dashboard.analysis_report(spark, odd_tables))
    assert len(report) == 10 and {r[0] for r in report} == {len(all_rows)}
    assert _is_sub_multiset([r[1:] for r in report], all_rows)
    assert rows_of(metrics.analysis_report(fixtures.gold(spark, []))) == []
    small = fixtures.ARRIVALS[:3]
    assert sorted(rows_of(metrics.preview(fixtures.gold(spark, small)))) == sorted(small)
