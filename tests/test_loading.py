"""Typed loads: validation, numbering, CSV staging round trips, reruns."""

import os
import datetime as dt

from pyspark.sql import functions as F

from chartloom.operators.loading import ALBUM, REVIEWS, TRACK, TRACK_CHART, build_table, number_rows, split_rows
from chartloom.plans import jobs
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import VersionedTable, write_dated_csv
from chartloom.sources.staged import scan_staged_csv


def test_rejects_with_reasons(spark):
    rows = [
        ("t1", "a1", "Song", "1000"),
        ("t2", "a1", "", "1000"),
        ("t3", "a1", "Song", "abc"),
        (None, None, "x", None),
        ("t1", "a1", "Song", "1000"),
    ]
    df = spark.createDataFrame(rows, "track_id string, album_id string, name string, duration_ms string")
    accepted, rejected = split_rows(df, TRACK)
    assert accepted.count() + rejected.count() == len(rows)
    reasons = {r["track_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"t2": "name", "t3": "duration_ms", None: "track_id,album_id,duration_ms"}
    table, _ = build_table(df, TRACK)
    assert [(r["id"], r["track_id"]) for r in table.collect()] == [(1, "t1")]


def test_album_release_dates(spark):
    rows = [("a", "A", "4", "album", d, "day") for d in ("2024", "2024-03", "2024-03-09", "0000", "2024-13")]
    rows = [(f"a{i}", *r[1:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "album_id string, name string, total_tracks string, album_type string, release_date string, release_date_precision string")
    accepted, rejected = split_rows(df, ALBUM)
    assert sorted(r["release_date"] for r in accepted.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 9)]
    assert {r["reason"] for r in rejected.collect()} == {"release_date"}


def test_review_dates_and_likes(spark):
    rows = [("t", "good", "2024-01-01 10:00", "3"), ("t", "no date", None, None), ("t", "bad date", "yesterday", "1"), ("t", "", "2024-01-01 10:00", "1"), ("t", "bad likes", None, "many")]
    df = spark.createDataFrame(rows, "track_id string, review string, date string, likes string")
    accepted, rejected = split_rows(df, REVIEWS)
    assert sorted(r["review"] for r in accepted.collect()) == ["good", "no date"]
    assert {r["review"]: r["reason"] for r in rejected.collect()} == {"bad date": "date", "": "review", "bad likes": "likes"}


def test_number_rows_is_dense_and_ordered_whatever_the_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 3, 17):
        numbered = number_rows(base.repartition(parts), ["k"]).collect()
        ids = sorted(r["id"] for r in numbered)
        assert ids == list(range(1, 5001))
        by_id = sorted(numbered, key=lambda r: r["id"])
        assert [r["k"] for r in by_id] == sorted(r["k"] for r in numbered)


def test_number_rows_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    assert [(r["id"], r["k"]) for r in number_rows(df, ["k"]).orderBy("id").collect()] == [(1, None), (2, "a"), (3, "b")]


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, ["k"]).count() == 0


def test_csv_staging_round_trip_is_exact(spark, scratch):
    # Made-up names with the characters staged files must survive.
    names = [" lead,trail ", 'q"uote', "multi\nline\r\nx", "é 中 ワゲ", "#*~/&", "a" * 5000, "﻿bom"]
    rows = [(f"t{i}", "alb", n, "1000", dt.date(2024, 3, 1)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "track_id string, album_id string, name string, duration_ms string, run_date date")
    write_dated_csv(df, scratch + "/track")
    back = scan_staged_csv(spark, scratch + "/track", TRACK.columns)
    assert sorted((r["track_id"], r["name"]) for r in back.collect()) == sorted((r[0], r[2]) for r in rows)


def test_dated_csv_rerun_replaces_only_its_date(spark, scratch):
    schema = "k string, run_date date"
    write_dated_csv(spark.createDataFrame([("a", dt.date(2024, 3, 1)), ("b", dt.date(2024, 3, 2))], schema), scratch + "/e")
    write_dated_csv(spark.createDataFrame([("c", dt.date(2024, 3, 2))], schema), scratch + "/e")
    back = scan_staged_csv(spark, scratch + "/e", ["k"])
    assert sorted((r["k"], r["run_date"]) for r in back.collect()) == [("a", dt.date(2024, 3, 1)), ("c", dt.date(2024, 3, 2))]


def test_versioned_table_switches_after_commit(spark, scratch):
    t = VersionedTable(spark, scratch + "/t")
    assert t.current() is None
    t.write(spark.createDataFrame([(1,)], "x int"))
    first = t.current()
    t.write(spark.createDataFrame([(2,)], "x int"))
    assert t.current() != first and [r["x"] for r in t.read().collect()] == [2]


def test_load_rerun_changes_nothing(spark, sf001):
    one = sorted(jobs.load_track_chart(spark, sf001).collect())
    two = sorted(jobs.load_track_chart(spark, sf001).collect())
    assert one == two and len(one) > 0


def test_track_chart_table_is_partitioned_by_date(spark, sf001):
    jobs.load_track_chart(spark, sf001)
    current = VersionedTable(spark, Layout.of(spark, sf001).table("track_chart")).current()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(current).select("path").collect()
    assert any("chart_date=" in r["path"] for r in files)


def test_accepted_plus_rejected_is_all_lines(spark, sf01):
    from chartloom.operators.charts import chart_rows

    rows = chart_rows(spark, sf01)
    accepted, rejected = split_rows(rows.select(*TRACK_CHART.columns), TRACK_CHART)
    assert accepted.count() + rejected.count() == rows.count()


def test_create_tables_keeps_or_replaces(spark, scratch):
    first = {r["table"]: r["action"] for r in jobs.create_tables(spark, scratch).collect()}
    assert set(first) >= {"album", "artist", "track", "track_artist", "track_chart", "information", "tags", "reviews", "genre", "album_genre"}
    assert set(first.values()) == {"created"}
    assert set(r["action"] for r in jobs.create_tables(spark, scratch).collect()) == {"kept"}
    assert set(r["action"] for r in jobs.create_tables(spark, scratch, replace=True).collect()) == {"replaced"}
    assert VersionedTable(spark, scratch + "/album").read().columns[0] == "id"


def test_staged_scan_round_trips_the_flattened_rows(spark, sf01):
    from chartloom.operators.catalogue import flatten_track

    staged = jobs.read_staged(spark, sf01, "track").collect()
    flat = flatten_track(spark, sf01).collect()

    def text(v):
        return None if v is None or v == "" else str(v)

    assert sorted((r["track_id"], r["album_id"], r["name"], r["duration_ms"], r["run_date"]) for r in staged) == sorted(
        (text(r["track_id"]), text(r["album_id"]), text(r["name"]), text(r["duration_ms"]), r["run_date"]) for r in flat
    )


def test_complete_staging_empties_partitions_and_writes_one_file_each(spark, scratch):
    path, schema = scratch + "/c", "x string, run_date string"
    rows = [(str(k), f"2024-03-0{1 + k % 2}") for k in range(400)]
    write_dated_csv(spark.createDataFrame(rows, schema).repartition(8), path, complete=True)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == 2
    write_dated_csv(spark.createDataFrame(rows[:1], schema), path, complete=True)
    assert [r["x"] for r in scan_staged_csv(spark, path, ["x"]).collect()] == ["0"]
