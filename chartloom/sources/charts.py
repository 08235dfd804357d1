"""Chart lines: the rows of downloaded regional daily chart CSV files.

A chart file is identified by its path `charts/<date>/regional-<region>-daily-<date>.csv`.
Files can be landed twice (identical copies) or downloaded again later under
the same path; only the latest download of a path counts."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions import chart_date_from_path, region_from_path
from chartloom.sources.tables import read_table

# Source fields of a chart file, all text, in the order of the chart_lines table.
CHART_FIELDS = (
    "rank",
    "uri",
    "artist_names",
    "track_name",
    "source",
    "peak_rank",
    "previous_rank",
    "days_on_chart",
    "streams",
)
# Fields a chart file must carry in its header.
REQUIRED_CHART_FIELDS = ("rank", "uri", "track_name", "peak_rank", "previous_rank", "days_on_chart", "streams")


def latest_chart_lines(lines: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Keep the rows of each path's latest download, each row once.

    The latest `fetched_at` per path is a small aggregate (one row per file)
    that the semi join can broadcast; the de-duplication hashes on
    (file_path, line_no, fetched_at), which spreads a large file over tasks."""
    latest = lines.groupBy("file_path").agg(F.max("fetched_at").alias("fetched_at"))
    kept = lines.join(latest, ["file_path", "fetched_at"], "left_semi")
    return kept.dropDuplicates(["file_path", "line_no", "fetched_at"]) if drop_copies else kept


def with_path_parts(lines: DataFrame) -> DataFrame:
    """Add the region and chart date taken from each line's file path."""
    return lines.withColumns(
        {"region": region_from_path("file_path"), "chart_date": chart_date_from_path("file_path")}
    )


def chart_lines_scan(lines: DataFrame) -> DataFrame:
    """Every surviving line with its source fields as landed text, plus the
    region and chart date taken from the path."""
    return with_path_parts(latest_chart_lines(lines)).select(
        "file_path", "line_no", *CHART_FIELDS, "fetched_at", "region", "chart_date"
    )


def scan_chart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lines of every file, latest download only, as text."""
    return chart_lines_scan(read_table(spark, tables_dir, "chart_lines"))


def _header_layouts(spark: SparkSession, paths) -> dict[tuple, list[str]]:
    """Files grouped by their header line.  Chart files are small (a day's
    chart of one region), so reading each file's first line is cheap; only
    the distinct layouts and their file names reach the driver."""
    files = spark.read.format("binaryFile").load(paths).select(
        "path", F.substring_index(F.decode("content", "UTF-8"), "\n", 1).alias("header")
    )
    header = F.regexp_replace(F.regexp_replace("header", "^\ufeff", ""), "\r$", "")
    grouped = files.select("path", header.alias("header")).groupBy("header").agg(F.collect_list("path").alias("paths"))
    return {tuple(next(csv.reader([r["header"]]))): r["paths"] for r in grouped.collect()}


def read_chart_csv_files(spark: SparkSession, paths, fetched_at=None) -> DataFrame:
    """Read downloaded chart CSV files, binding columns by header name.

    Files are grouped by header layout; each layout is read with its own
    header as the schema and Spark's header check on, so a file is bound by
    its own column names, and the layouts are united by name.  A missing
    required field raises; extra columns are ignored.  Line numbers are the
    row order within each file."""
    options = dict(header=True, multiLine=True, escape='"', quote='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    parts = []
    for header, files in sorted(_header_layouts(spark, paths).items()):
        missing = [c for c in REQUIRED_CHART_FIELDS if c not in header]
        if missing:
            raise ValueError(f"chart files lack header columns {missing}: {files[:3]}")
        schema = ", ".join(f"`{c}` string" for c in header)
        raw = spark.read.schema(schema).options(**options, enforceSchema=False).csv(files)
        fields = [F.col(f"`{c}`") if c in header else F.lit(None).cast("string").alias(c) for c in CHART_FIELDS]
        parts.append(raw.select(F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_order"), *fields))
    if not parts:
        raise ValueError(f"no chart files under {paths}")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    rel_path = F.regexp_extract("_path", r"(charts/[^/]+/[^/]+)\z", 1)
    out = out.withColumn("file_path", F.when(rel_path != "", rel_path).otherwise(F.col("_path")))
    w = Window.partitionBy("file_path").orderBy("_order")
    out = out.withColumn("line_no", F.row_number().over(w))
    ts = F.lit(fetched_at).cast("timestamp_ntz") if fetched_at is not None else F.lit(None).cast("timestamp_ntz")
    return out.withColumn("fetched_at", ts).select("file_path", "line_no", *CHART_FIELDS, "fetched_at")


# Reference SQL (DuckDB, raw tables as views under their names).
SCAN_CHART_CSV_SQL = r"""
WITH latest_lines AS (
  SELECT DISTINCT l.*
  FROM chart_lines l
  JOIN (SELECT file_path, max(fetched_at) AS fetched_at FROM chart_lines GROUP BY file_path) m
    USING (file_path, fetched_at)
)
SELECT file_path, line_no, rank, uri, artist_names, track_name, source, peak_rank, previous_rank, days_on_chart,
       streams, fetched_at,
       string_split(string_split(file_path, '/')[-1], '-')[2] AS region,
       TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS chart_date
FROM latest_lines"""
