"""What the daily checks write and log."""

import logging

from pyspark.sql import functions as F

from chartloom.operators.charts import chart_rows
from chartloom.plans import checks, jobs
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import PartitionVersions, VersionedTable


def test_both_sides_of_the_typed_load_are_kept(spark, sf001):
    returned = checks.typed_load_filter(spark, sf001).count()
    accepted, rejected = (checks.checked_lines(spark, sf001, side) for side in (True, False))
    assert rejected.count() == returned > 0 and rejected.where("reason = ''").isEmpty()
    assert accepted.count() + returned == chart_rows(spark, sf001).count()
    assert dict(accepted.dtypes)["stream_count"] == "bigint" and accepted.where("stream_count IS NULL").isEmpty()


def test_retries_are_written_up_to_a_bound(spark, sf01):
    table = VersionedTable(spark, Layout.of(spark, sf01).state("single_retries"))
    for bound in (1, 2):  # every id of these tables was asked for at least once
        failed = checks.route_error_items(spark, sf01, max_attempts=bound)
        expected = {(r["kind"], r["requested_id"]) for r in failed.where(F.col("attempts") < bound).collect()}
        assert {(r["kind"], r["requested_id"]) for r in table.read().collect()} == expected and bool(expected) == (bound > 1)


def test_counts_are_logged(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, logger="chartloom"):
        counts = {str(r["chart_date"]): r for r in checks.run_counts(spark, sf001).collect()}
        jobs.land_raw(spark, sf001)
    lines = [m for m in caplog.messages if m.startswith("run counts")]
    assert len(lines) == len(counts) and all(f"lines {r['lines']}" in m for m, r in zip(lines, (counts[d] for d in sorted(counts))))
    failed = checks.route_error_items(spark, sf001).count()
    assert any(m.startswith("land_raw") and m.endswith(f" {failed} failed") for m in caplog.messages)


def test_reviews_are_staged_in_a_fixed_number_of_folders(spark, sf01, monkeypatch):
    monkeypatch.setattr(jobs, "REVIEW_BUCKETS", 8)
    tracks = jobs.load_reviews(spark, sf01).select(F.count_distinct("track_id")).first()[0]
    assert len(PartitionVersions(spark, Layout.of(spark, sf01).staged("reviews")).current_paths()) <= 8 < tracks
