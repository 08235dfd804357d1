"""Fetch planning: shards, batches, a fetcher run in tasks, retries."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from chartloom.operators import fetch
from chartloom.plans import jobs
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import RunTable


def ids_frame(spark, n):
    return spark.createDataFrame([(f"id{i:03d}",) for i in range(n)], "track_id string")


def test_shard_sizes(spark):
    for n, sizes in ((7, [3, 3, 1]), (4, [2, 2]), (1, [1])):
        shards, _ = fetch.shard_rows_of(ids_frame(spark, n), 3)
        counts = sorted(shards.groupBy("shard").count().collect())
        assert [r["count"] for r in counts] == sizes
        assert shards.select("track_id").distinct().count() == n


def test_batches_of_twenty(spark):
    shards, size = fetch.shard_rows_of(ids_frame(spark, 41), 1)
    batches = fetch.batch_ids_of(shards, size).orderBy("batch").collect()
    assert [b["n_ids"] for b in batches] == [20, 20, 1]
    joined = ",".join(b["ids"] for b in batches).split(",")
    assert joined == [f"id{i:03d}" for i in range(41)]


def test_enrich_batches_with_a_fake_fetcher(spark):
    calls = []

    def fetcher(kind, ids):
        # Made-up documents standing in for a catalogue service.
        if "bad" in ids:
            raise IOError("service unavailable")
        return [json.dumps({"id": i, "name": i.upper()}) if i != "gone" else None for i in ids]

    batches = spark.createDataFrame([("tracks", "a,b,gone"), ("tracks", "bad,c")], "kind string, ids string")
    out = fetch.enrich_batches(batches, fetcher, partitions=2).collect()
    items = {r["requested_id"]: r["item"] for r in out}
    assert json.loads(items["a"])["name"] == "A" and items["gone"] is None
    assert items["bad"] is None and items["c"] is None
    assert sorted(r["pos"] for r in out if r["requested_id"] in ("a", "b", "gone")) == [1, 2, 3]
    del calls


def test_items_pair_by_position_and_latest_answer_wins(spark):
    # Made-up recorded responses: a failed request, its repeat, and an error item.
    rows = [
        (1, "tracks", "x,y", "2024-03-01 10:00:00", None),
        (2, "tracks", "x,y", "2024-03-01 11:00:00", json.dumps({"tracks": [{"id": "x2", "name": "X"}, {"error": {"status": 404, "message": "no"}}]})),
        (3, "tracks", "y", "2024-03-01 09:00:00", json.dumps({"tracks": [{"id": "y", "name": "Y"}]})),
    ]
    responses = spark.createDataFrame(rows, "response_id long, kind string, requested_ids string, requested_at string, body string").withColumn(
        "requested_at", F.col("requested_at").cast("timestamp_ntz")
    )
    routed = {r["requested_id"]: r for r in fetch.route_error_items_of(responses).collect()}
    assert set(routed) == {"y"} and routed["y"]["reason"] == "error" and routed["y"]["error_status"] == 404
    assert routed["y"]["attempts"] == 3
    landed = {r["object_key"]: r for r in fetch.land_raw_of(responses).collect()}
    assert list(landed) == ["raw/catalogue/tracks/x.json"]
    assert json.loads(landed["raw/catalogue/tracks/x.json"]["payload"])["id"] == "x2"


def test_retries_are_bounded(spark, sf01):
    failed = jobs.catalogue_fetch(spark, sf01).where(F.col("status").isin("error", "null")).count()
    assert jobs.retry_ids(spark, sf01, max_attempts=1).where("NOT retry").count() == failed > 0
    assert jobs.retry_ids(spark, sf01, max_attempts=10).where("retry").count() == failed


def test_a_callers_fetcher(spark):
    """Documents come from the caller's function, in requests of at most 20 ids of one
    kind.  A repeated run asks nothing again; a later cycle asks again for what failed,
    until it has failed three times."""
    tables, calls = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [(f"charts/2024-03-01/regional-aa-daily-2024-03-01.csv", i, f"music:track:t{i:02d}") for i in range(45)]
    spark.createDataFrame(lines, "file_path string, line_no int, uri string").write.parquet(f"{tables}/chart_lines.parquet")
    keys = [("raw/catalogue/tracks/t00.json", 1, dt.datetime(2024, 2, 1)), ("raw/catalogue/artists/a1.json", 1, dt.datetime(2024, 2, 1))]
    spark.createDataFrame(keys, "object_key string, size long, last_modified timestamp_ntz").write.parquet(f"{tables}/object_keys.parquet")

    def fetcher(kind, ids):
        # Made-up documents standing in for a catalogue service; each call leaves a file.
        with tempfile.NamedTemporaryFile("w", dir=calls, delete=False) as note:
            note.write(f"{kind} {len(ids)} {'t07' in ids}")
        extra = {"album": {"id": "b1"}, "artists": [{"id": f"a{n}"} for n in range(25)]} if kind == "tracks" else {}
        return [None if i == "t07" else json.dumps({"id": i, "name": i.upper(), **extra}) for i in ids]

    def noted():
        return sorted(open(os.path.join(calls, name)).read() for name in os.listdir(calls))

    got = {(r["kind"], r["requested_id"]): r for r in jobs.catalogue_fetch(spark, tables, fetch=fetcher).collect()}
    first = noted()
    assert len(got) == 44 + 1 + 24 and ("track", "t00") not in got and ("artist", "a1") not in got
    assert got["track", "t07"]["status"] == "null" and got["album", "b1"]["name"] == "B1"
    assert {c.split()[0] for c in first} == {"tracks", "albums", "artists"} and max(int(c.split()[1]) for c in first) <= 20
    assert len(jobs.catalogue_fetch(spark, tables, fetch=fetcher).collect()) == len(got) and noted() == first
    asked = []
    for day in ("2024-03-02", "2024-03-03", "2024-03-04"):
        before = sum("True" in c for c in noted())
        jobs.fetch_documents(spark, tables, fetch=fetcher, cycle=day)
        asked.append(sum("True" in c for c in noted()) - before)
    assert asked == [1, 1, 0]
    landed = RunTable(spark, Layout.of(spark, tables).raw("catalogue_fetched")).read(["object_key"])
    assert landed.count() == 68 and landed.where("object_key = 'raw/catalogue/tracks/t01.json'").count() == 1
