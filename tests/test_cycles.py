"""Jobs that continue, repair or extend what earlier runs wrote."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from chartloom.plans.backfill import backfill_cycles
from chartloom.plans.layout import Layout
from chartloom.plans.repair import repair_uploads
from chartloom.plans.sinks import RunTable

LINE = "file_path string, line_no int, rank string, peak_rank string, previous_rank string, days_on_chart string, streams string, uri string, fetched_at timestamp_ntz, track_name string"
OBJECT = "object_key string, size long, last_modified timestamp_ntz"


def write(spark, tables):
    """Small raw tables, made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def lines(day, region, tracks, at=dt.datetime(2024, 3, 9)):
    path = f"charts/2024-03-{day:02d}/regional-{region}-daily-2024-03-{day:02d}.csv"
    return [(path, i, str(i), "1", "-1", "1", "10" if t != "bad" else "1,0", f"music:track:{t}", at, None) for i, t in enumerate(tracks, 1)]


def test_backfill_stops_and_resumes(spark):
    charts = lines(1, "aa", ["t1", "t2", "old"]) + lines(1, "bb", ["t1"]) + lines(2, "aa", ["t2", "t3", "late", "bad", ""]) + lines(5, "aa", ["t3", "t4", "t1"])
    keys = [("raw/catalogue/tracks/old.json", 1, dt.datetime(2024, 2, 1)), ("raw/catalogue/tracks/late.json", 1, dt.datetime(2024, 3, 1, 12))]
    folder = write(spark, {"chart_lines": (LINE, charts), "object_keys": (OBJECT, keys)})
    whole = [tuple(r)[1:] for r in backfill_cycles(spark, folder).collect()]
    assert whole == [(2, 4, 2), (1, 3, 3), (0, 0, 0), (0, 0, 0), (1, 3, 1)]
    parts = backfill_cycles(spark, folder, max_days=2).collect() + backfill_cycles(spark, folder, max_days=1, resume=True).collect()
    parts += backfill_cycles(spark, folder, resume=True).collect()
    assert [tuple(r)[1:] for r in parts] == whole and backfill_cycles(spark, folder, resume=True).count() == 0
    later = backfill_cycles(spark, folder, dt.date(2024, 3, 2)).collect()
    assert [r["new_tracks"] for r in later] == [3, 0, 0, 2]  # t2, t3 and bad; t4 and t1


def test_uploads_are_repaired(spark):
    doc = "object_key string, run_date date, payload string"
    old, new = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    docs = [("raw/a/1.json", old, "first"), ("raw/a/1.json", new, "second"), ("raw/a/2.json", old, "stored"), ("raw/a/3.json", old, None)]
    charts = lines(1, "aa", ["t1", "t2"]) + lines(1, "aa", ["t5"], dt.datetime(2024, 3, 10)) + lines(1, "bb", ["t1"])
    objects = ["raw/a/", "raw/a/1.json.tmp", "raw/a/2.json", "raw/a/_SUCCESS", "raw/x/odd.csv", "raw/charts/2024-03-01/regional-bb-daily-2024-03-01.csv"]
    tables = {"catalogue_docs": (doc, docs), "info_docs": (doc, []), "review_docs": (doc, docs[:1]), "chart_lines": (LINE, charts)}
    folder = write(spark, {**tables, "object_keys": (OBJECT, [(k, 1, dt.datetime(2024, 3, 1)) for k in objects])})
    chart = "raw/charts/2024-03-01/regional-aa-daily-2024-03-01.csv"
    assert {tuple(r) for r in repair_uploads(spark, folder).collect()} == {("raw/a/1.json", "missing"), ("raw/a/3.json", "missing"), (chart, "missing"), ("raw/x/odd.csv", "orphan")}
    layout = Layout.of(spark, folder)
    assert [(r["object_key"], r["payload"]) for r in RunTable(spark, layout.raw("repaired_documents")).history().collect()] == [("raw/a/1.json", "second")]
    assert [(r["object_key"], r["uri"]) for r in RunTable(spark, layout.raw("repaired_charts")).history().collect()] == [(chart, "music:track:t5")]
