"""Jobs that keep what a daily run leaves out: rejected lines, unanswered ids, counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import reports
from chartloom.operators.charts import chart_rows
from chartloom.operators.fetch import route_error_items_of
from chartloom.operators.loading import TRACK_CHART, validate
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import VersionedTable
from chartloom.sources.api import api_responses

log = logging.getLogger("chartloom")


def typed_load_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every chart line for the typed load and return the lines that fail with the
    failing fields.  Accepted lines are written typed and rejected ones as they landed,
    in one pass over the lines; see `checked_lines`."""
    checked = validate(chart_rows(spark, tables_dir), TRACK_CHART, keep=("file_path", "line_no")).withColumn("accepted", F.col("reason") == "")
    VersionedTable(spark, Layout.of(spark, tables_dir).state("checked_chart_lines")).write(checked, ("accepted",))
    return checked_lines(spark, tables_dir, False).select("file_path", "line_no", "reason")


def checked_lines(spark: SparkSession, tables_dir: str, accepted: bool) -> DataFrame:
    """The accepted lines of the last check with their typed columns, or the rejected
    ones with the fields as text and the reason."""
    lines = VersionedTable(spark, Layout.of(spark, tables_dir).state("checked_chart_lines")).read().where(F.col("accepted") == accepted)
    if accepted:
        return lines.select("file_path", "line_no", *TRACK_CHART.columns)
    return lines.select("file_path", "line_no", *[F.col(f"raw_{c}").alias(c) for c in TRACK_CHART.columns], "reason")


def route_error_items(spark: SparkSession, tables_dir: str, max_attempts: int = 3) -> DataFrame:
    """Ids whose latest answer was an error or null.  Those with fewer than
    `max_attempts` requests are written to the table of single-id retries."""
    failed = route_error_items_of(api_responses(spark, tables_dir)).checkpoint(eager=True)
    retries = VersionedTable(spark, Layout.of(spark, tables_dir).state("single_retries"))
    written = retries.write(failed.where(F.coalesce("attempts", F.lit(0)) < max_attempts)) or 0
    log.info("error items: %d to retry, %d given up", written, failed.count() - written)
    return failed


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of each chart date, also logged with one line per date."""
    counts = reports.run_counts(spark, tables_dir).checkpoint(eager=True)
    for r in counts.orderBy("chart_date").collect():
        log.info("run counts %s", ", ".join(f"{name} {value}" for name, value in r.asDict().items()))
    return counts
