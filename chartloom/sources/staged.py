"""Staged CSV files: one header line, comma separated, optional '"' quoting,
fields bound by position, read across every run-date folder under a prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = dict(
    header=True,
    quote='"',
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
    encoding="UTF-8",
)
CSV_READ_OPTIONS = dict(
    header=True,
    quote='"',
    escape='"',
    multiLine=True,
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
    mode="PERMISSIVE",
    encoding="UTF-8",
)


def scan_staged_csv(spark: SparkSession, prefix: str, columns) -> DataFrame:
    """All staged files under `prefix` as text columns named `columns` by
    position, newest version of each partition (e.g. each run date) only.
    Partition folders such as `run_date=...` become columns too; empty
    fields read as null, as the warehouse load treats them."""
    from chartloom.plans.sinks import PartitionVersions

    schema = ", ".join(f"`{c}` string" for c in columns)
    df = PartitionVersions(spark, prefix).read("csv", schema, CSV_READ_OPTIONS)
    return df if df is not None else spark.createDataFrame([], schema)
