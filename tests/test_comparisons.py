"""Analyses over a few made-up facts, with results worked out by hand."""

import datetime as dt

import pytest

from chartloom.operators.movement import rising_tracks_of, weekly_charts_of
from chartloom.operators.profile import release_age_streams_of, track_profile_of
from chartloom.operators.quality import chart_file_gaps_of
from chartloom.operators.similarity import artist_collaborations_of, region_similarity_of

FACT = "track_id string, now_rank int, peak_rank int, previous_rank int, total_days_on_chart int, stream_count long, region string, chart_date date"


def day(d):
    return dt.date(2024, 3, d)


def facts(spark, rows):
    """Facts from (track, region, day of March 2024, streams)."""
    return spark.createDataFrame([(t, 3, 1, -1, 1, s, r, day(d)) for t, r, d, s in rows], FACT)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_region_similarity(spark):
    charted = [("x", "a", 1, 30), ("x", "a", 2, 30), ("y", "a", 1, 40), ("x", "b", 1, 1), ("z", "b", 1, 3), ("z", "c", 1, 5), ("y", "c", 1, 0), ("q", "D", 1, 9)]
    got = {(a, b): (n, pytest.approx(o)) for a, b, n, o in rows(region_similarity_of(facts(spark, charted)))}
    assert got == {("D", "a"): (0, 0), ("D", "b"): (0, 0), ("D", "c"): (0, 0), ("a", "b"): (1, 0.25), ("a", "c"): (0, 0), ("b", "c"): (1, 0.75)}


def test_artist_collaborations(spark):
    charted = facts(spark, [("x", "a", 1, 10), ("x", "b", 1, 5), ("y", "a", 1, 1), ("solo", "a", 1, 99)])
    links = [("x", "p"), ("x", "q"), ("x", "r"), ("y", "q"), ("y", "p"), ("solo", "p"), ("uncharted", "p"), ("uncharted", "s")]
    names = [("p", "Pia", "artist"), ("p", "Old Pia", "artist"), ("q", "Quinn", "artist")]
    got = artist_collaborations_of(charted, spark.createDataFrame(links, "track_id string, artist_id string"), spark.createDataFrame(names, "artist_id string, name string, type string"))
    assert {r[:2]: r[2:] for r in rows(got)} == {("p", "q"): ("Old Pia", "Quinn", 2, 16), ("p", "r"): ("Old Pia", None, 1, 15), ("q", "r"): ("Quinn", None, 1, 15)}


def test_rising_tracks(spark):
    charted = [("x", "a", 1, 10), ("x", "a", 2, 15), ("x", "b", 2, 999), ("y", "a", 1, 1), ("y", "a", 2, 6), ("fell", "a", 1, 9), ("fell", "a", 2, 8), ("x", "a", 4, 50)]
    names = spark.createDataFrame([("y", "Why"), ("y", "Wry")], "track_id string, name string")
    assert rows(rising_tracks_of(facts(spark, charted), names)) == [(day(2), 1, "x", None, 5, 15), (day(2), 2, "y", "Why", 5, 6)]
    assert len(rows(rising_tracks_of(facts(spark, charted), names, k=1))) == 1


def test_weekly_charts(spark):
    # Weeks begin on 4, 11 and 25 March; region codes in either case are one region.
    charted = [("x", "a", 4, 10), ("x", "A", 4, 10), ("x", "a", 10, 1), ("y", "a", 5, 20), ("x", "a", 11, 7), ("x", "a", 25, 1), ("y", "a", 25, 1)]
    assert rows(weekly_charts_of(facts(spark, charted))) == [
        ("a", day(4), "x", 11, 2, -1, 2, 1),
        ("a", day(4), "y", 20, 1, -1, 1, 1),
        ("a", day(11), "x", 7, 1, 2, 1, 2),
        ("a", day(25), "x", 1, 1, -1, 1, 3),
        ("a", day(25), "y", 1, 2, -1, 1, 2),
    ]


def test_chart_file_gaps(spark):
    paths = ["charts/2024-03-01/regional-aa-daily-2024-03-01.csv", "charts/2024-03-01/regional-BB-daily-2024-03-01.csv"] * 2
    paths += ["charts/2024-03-03/regional-bb-daily-2024-03-03.csv", "charts/2024-03-03/chart_export_0f.csv", "charts/2024-03-03/chart_export_1f.csv"]
    got = chart_file_gaps_of(spark.createDataFrame([(p,) for p in paths], "file_path string"))
    assert rows(got) == [("aa", day(2), 0), ("aa", day(3), 2), ("bb", day(2), 0)]


class Loaded:
    """Loaded tables by name, standing in for the catalogue and the fan site."""

    def __init__(self, **tables):
        self.__dict__.update({name: lambda table=table: table for name, table in tables.items()})


def test_profile_and_release_years(spark):
    frame = spark.createDataFrame
    charted = facts(spark, [("x", "a", 1, 10), ("x", "b", 2, 5), ("bare", "a", 1, 7)])
    tracks = frame([("x", "al1", "X"), ("x", "al2", "X (live)"), ("x", "al1", "Ex")], "track_id string, album_id string, name string")
    albums = frame([("al1", day(9)), ("al2", dt.date(1999, 1, 1)), ("al2", day(1))], "album_id string, release_date date")
    cat = Loaded(
        tracks=tracks,
        albums=albums,
        bridge=frame([("x", "p"), ("x", "q"), ("x", "twin"), ("x", "nameless")], "track_id string, artist_id string"),
        artists=frame([("p", "Pia"), ("p", "Zed"), ("q", "Ann"), ("twin", "Ann")], "artist_id string, name string"),
    )
    site = Loaded(
        tags=frame([("x", "pop"), ("x", "Pop"), ("other", "pop")], "track_id string, tags string"),
        information=frame([("x", 5), ("x", 8), ("x", None)], "track_id string, listeners long"),
        reviews=frame([("x", "good")] * 3, "track_id string, review string"),
    )
    assert {r[0]: r[1:] for r in map(tuple, track_profile_of(charted, cat, site).collect())} == {
        "x": ("Ex", ["Ann", "Pia"], dt.date(1999, 1, 1), ["Pop", "pop"], 8, 3, 15, 2, 3),
        "bare": (None, [], None, [], None, 0, 7, 1, 3),
    }
    assert {tuple(r) for r in release_age_streams_of(charted, tracks, albums).collect()} == {(1999, 15, 1), (None, 7, 1)}
