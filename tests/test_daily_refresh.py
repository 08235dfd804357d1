"""One business date end to end; rerunning the date changes nothing."""

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from chartloom.operators import fetch
from chartloom.operators.loading import TABLES
from chartloom.plans import jobs
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import RunTable, VersionedTable
from chartloom.sources.tables import RAW_TABLES


def _tables(spark, tables_dir):
    layout = Layout(Layout.of(spark, tables_dir).root + "/refresh")
    return {name: sorted(tuple(r) for r in VersionedTable(spark, layout.table(name)).read().collect()) for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rerunning_a_date_changes_nothing(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = jobs.daily_refresh(spark, tables).collect()
    first = {r["table"]: r["rows"] for r in run}
    before = _tables(spark, tables)
    second = {r["table"]: r["rows"] for r in jobs.daily_refresh(spark, tables, run[0]["run_date"]).collect()}
    assert first == second and set(first) == set(TABLES)
    assert _tables(spark, tables) == before
    assert first["track_chart"] > 0 and first["track"] > 0


def test_landed_documents_and_successive_days(spark):
    """The first refresh holds every landed document; calls without a date go on from
    the day after the last."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    days = sorted({r[0] for r in spark.read.parquet(f"{tables}/chart_lines.parquet").select(F.split("file_path", "/")[1]).collect()})
    ran = [str(jobs.daily_refresh(spark, tables).first()["run_date"])]
    held = _tables(spark, tables)
    for name in ("track", "album", "artist", "track_artist", "information", "tags"):
        numbered = int(TABLES[name].numbered)
        loaded = {tuple(r)[numbered:] for r in getattr(jobs, f"load_{name}")(spark, tables).collect()}
        assert loaded and loaded <= {r[numbered:] for r in held[name]}, name
    ran.append(str(jobs.daily_refresh(spark, tables).first()["run_date"]))
    assert ran == days[:2]


def test_new_documents_reach_the_tables(spark):
    """Tracks known only from recorded answers and saved pages are loaded."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    for name in ("chart_lines", "fan_pages"):
        read(name).write.parquet(f"{tables}/{name}.parquet")
    for name in ("object_keys", "catalogue_docs", "info_docs", "review_docs"):  # nothing has landed yet
        read(name).limit(0).write.parquet(f"{tables}/{name}.parquet")
    # Every catalogue document as the answer to a request of its own.
    docs = read("catalogue_docs").dropDuplicates(["object_key"])
    plural = F.concat("kind", F.lit("s"))
    answers = docs.select(
        F.xxhash64("object_key").alias("response_id"),
        plural.alias("kind"),
        F.regexp_extract("object_key", r"([^/]+)\.json$", 1).alias("requested_ids"),
        F.lit(dt.datetime(2024, 3, 9)).cast("timestamp_ntz").alias("requested_at"),
        F.concat(F.lit('{"'), plural, F.lit('": ['), "payload", F.lit("]}")).alias("body"),
    )
    answers.write.parquet(f"{tables}/api_responses.parquet")
    days = sorted(r[0] for r in read("chart_lines").select(F.split("file_path", "/")[1]).distinct().collect())[:2]
    scraped = set()
    for day in days:
        jobs.daily_refresh(spark, tables, day).collect()
        loaded = _tables(spark, tables)
        assert all(loaded[name] for name in ("track", "album", "artist", "information", "tags", "reviews"))
        ids = lambda name, at=1: {r[at] for r in loaded[name]}
        assert scraped <= ids("reviews")
        scraped = ids("reviews")
        charted = {r["track_id"] for r in fetch.new_track_ids(spark, tables).where(F.col("chart_date") == day).collect()}
        answered = {r["requested_id"] for r in jobs.fetch_documents(spark, tables, dates=[day])[0].where("kind = 'track' AND status = 'ok'").collect()}
        paged = {r["track_id"] for r in read("fan_pages").where("kind = 'track' AND html IS NOT NULL").collect()}
        assert answered and len(answered - ids("track")) <= 0.1 * len(answered)  # some answers hold rows that the table rejects
        assert charted & paged and len(charted & paged & ids("information")) > 0


def test_limited_runs_keep_each_others_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tracks = sorted(r[0] for r in spark.read.parquet(f"{source}/fan_pages.parquet").select("track_id").distinct().collect())
    halves = tracks[::2], tracks[1::2]
    layout, held = Layout.of(spark, source), []
    for half in halves:
        jobs.scrape_info_documents(spark, source, spark.createDataFrame([(t,) for t in half], "track_id string"))
        held.append({r["object_key"] for r in RunTable(spark, layout.raw("information")).read(["object_key"]).collect()})
    assert held[0] < held[1]
