"""Chart normalisation, validation, fact building and chart-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import chart_date_from_path, id_from_uri, strict_int
from chartloom.operators.loading import TRACK_CHART, accepted_rows, split_rows
from chartloom.sources.charts import latest_chart_lines, with_path_parts
from chartloom.sources.tables import read_table

NORMALIZED_COLUMNS = (
    "file_path",
    "line_no",
    "track_id",
    "track_name",
    "now_rank",
    "peak_rank",
    "previous_rank",
    "total_days_on_chart",
    "stream_count",
    "region",
    "chart_date",
)
FACT_COLUMNS = TRACK_CHART.columns


def normalize_chart(lines: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Chart lines (latest download per path) to normalised chart rows:
    track id from the URI, ranks and streams as strict integers (null when
    not an optional '-' and ASCII digits), region and date from the path.
    `drop_copies=False` keeps landed copies of a line, for callers that
    de-duplicate whole facts anyway (saving a shuffle of every line)."""
    return normalize_lines(latest_chart_lines(lines, drop_copies)).drop("fetched_at")


def normalize_lines(lines: DataFrame, extra=()) -> DataFrame:
    """Row-by-row part of the normalisation, keeping `fetched_at` so the
    latest-download rule can run later (as the streaming ingest does).
    `extra` source columns are carried along unchanged."""
    latest = with_path_parts(lines)
    return latest.select(
        *extra,
        "file_path",
        "line_no",
        id_from_uri("uri").alias("track_id"),
        "track_name",
        strict_int("rank").alias("now_rank"),
        strict_int("peak_rank").alias("peak_rank"),
        strict_int("previous_rank").alias("previous_rank"),
        strict_int("days_on_chart").alias("total_days_on_chart"),
        strict_int("streams", "bigint").alias("stream_count"),
        "region",
        "chart_date",
        "fetched_at",
    )


def latest_normalized(rows: DataFrame) -> DataFrame:
    """The latest-download rule applied to normalised rows."""
    return latest_chart_lines(rows).select(*NORMALIZED_COLUMNS)


def chart_rows(spark: SparkSession, tables_dir: str, drop_copies: bool = True) -> DataFrame:
    """Normalised rows of every chart date."""
    return normalize_chart(read_table(spark, tables_dir, "chart_lines"), drop_copies)


def rejected_chart_rows(rows: DataFrame) -> DataFrame:
    """Lines with a failing field and the failing fields, in table order."""
    _, rejected = split_rows(rows, TRACK_CHART, keep=("file_path", "line_no"))
    return rejected.select("file_path", "line_no", "reason")


def chart_facts(rows: DataFrame) -> DataFrame:
    """Accepted chart facts: typed, no failing field, each distinct fact once."""
    return accepted_rows(rows.select(*FACT_COLUMNS), TRACK_CHART)


def typed_load_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lines that fail the typed load, with the failing fields."""
    return rejected_chart_rows(chart_rows(spark, tables_dir))


def late_chart_files_of(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """One row per chart file: versions (distinct downloads), copies (the most
    times one line of one download was landed), first and last download,
    whole days from the start of the chart date to the first download, and
    whether that lag reaches `late_after_days`."""
    per_line = lines.groupBy("file_path", "line_no", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_path").agg(
        F.countDistinct("fetched_at").alias("versions"),
        F.max("n").alias("copies"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    chart_date = chart_date_from_path("file_path")
    lag = F.datediff(F.to_date("first_fetched"), chart_date)
    return per_file.select(
        "file_path",
        chart_date.alias("chart_date"),
        F.col("versions").cast("bigint"),
        F.col("copies").cast("bigint"),
        "first_fetched",
        "last_fetched",
        lag.cast("int").alias("lag_days"),
        (lag >= F.lit(late_after_days)).alias("late"),
    )


def late_chart_files(spark: SparkSession, tables_dir: str, late_after_days: int = 3) -> DataFrame:
    """Every chart file with its downloads, copies and lateness."""
    return late_chart_files_of(read_table(spark, tables_dir, "chart_lines"), late_after_days)


def run_date_cursor(lines: DataFrame) -> DataFrame:
    """The latest ingested chart date (date directory of any chart line) and
    the next date a daily cycle should process."""
    last = lines.select(chart_date_from_path("file_path").alias("d")).agg(F.max("d").alias("last_date"))
    return last.select("last_date", F.date_add("last_date", 1).alias("next_date"))


def run_counts_of(lines: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Per chart date with files: files, surviving lines, rejected lines,
    distinct accepted facts and new track ids, as a daily run logs them."""
    rows = normalize_chart(lines)
    volume = rows.groupBy("chart_date").agg(
        F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    rejected = (
        rejected_chart_rows(rows)
        .withColumn("chart_date", chart_date_from_path("file_path"))
        .groupBy("chart_date")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    accepted = chart_facts(rows).groupBy("chart_date").agg(F.count(F.lit(1)).alias("accepted"))
    new = new_ids.groupBy("chart_date").agg(F.count(F.lit(1)).alias("new_tracks"))
    out = volume.join(rejected, "chart_date", "left").join(accepted, "chart_date", "left").join(new, "chart_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "chart_date",
        F.col("files").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.coalesce(F.col("rejected").cast("bigint"), zero).alias("rejected"),
        F.coalesce(F.col("accepted").cast("bigint"), zero).alias("accepted"),
        F.coalesce(F.col("new_tracks").cast("bigint"), zero).alias("new_tracks"),
    )


# Reference SQL (DuckDB, raw tables as views under their names).
LATEST_CHART_LINES_CTE = r"""
latest_lines AS (
  SELECT DISTINCT l.*
  FROM chart_lines l
  JOIN (SELECT file_path, max(fetched_at) AS fetched_at FROM chart_lines GROUP BY file_path) m
    USING (file_path, fetched_at)
)"""

CHART_ROWS_CTE = LATEST_CHART_LINES_CTE + r""",
chart_rows AS (
  SELECT file_path, line_no,
    string_split(uri, ':')[-1] AS track_id,
    track_name,
    CASE WHEN regexp_full_match(rank, '-?[0-9]+') THEN TRY_CAST(rank AS INTEGER) END AS now_rank,
    CASE WHEN regexp_full_match(peak_rank, '-?[0-9]+') THEN TRY_CAST(peak_rank AS INTEGER) END AS peak_rank,
    CASE WHEN regexp_full_match(previous_rank, '-?[0-9]+') THEN TRY_CAST(previous_rank AS INTEGER) END AS previous_rank,
    CASE WHEN regexp_full_match(days_on_chart, '-?[0-9]+') THEN TRY_CAST(days_on_chart AS INTEGER) END AS total_days_on_chart,
    CASE WHEN regexp_full_match(streams, '-?[0-9]+') THEN TRY_CAST(streams AS BIGINT) END AS stream_count,
    string_split(string_split(file_path, '/')[-1], '-')[2] AS region,
    TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS chart_date,
    source
  FROM latest_lines
)"""

CHART_FACTS_CTE = CHART_ROWS_CTE + r""",
facts AS (
  SELECT DISTINCT track_id, now_rank, peak_rank, previous_rank, total_days_on_chart, stream_count, region, chart_date
  FROM chart_rows
  WHERE nullif(track_id, '') IS NOT NULL AND now_rank IS NOT NULL AND peak_rank IS NOT NULL
    AND previous_rank IS NOT NULL AND total_days_on_chart IS NOT NULL AND stream_count IS NOT NULL
    AND nullif(region, '') IS NOT NULL AND chart_date IS NOT NULL
)"""

TYPED_LOAD_FILTER_SQL = "WITH " + CHART_ROWS_CTE + r""",
checked AS (
  SELECT file_path, line_no, concat_ws(',',
    CASE WHEN nullif(track_id, '') IS NULL THEN 'track_id' END,
    CASE WHEN now_rank IS NULL THEN 'now_rank' END,
    CASE WHEN peak_rank IS NULL THEN 'peak_rank' END,
    CASE WHEN previous_rank IS NULL THEN 'previous_rank' END,
    CASE WHEN total_days_on_chart IS NULL THEN 'total_days_on_chart' END,
    CASE WHEN stream_count IS NULL THEN 'stream_count' END,
    CASE WHEN nullif(region, '') IS NULL THEN 'region' END,
    CASE WHEN chart_date IS NULL THEN 'chart_date' END) AS reason
  FROM chart_rows
)
SELECT file_path, line_no, reason FROM checked WHERE reason <> ''"""

LATE_CHART_FILES_SQL = r"""
WITH per_line AS (
  SELECT file_path, line_no, fetched_at, count(*) AS n FROM chart_lines GROUP BY ALL
), per_file AS (
  SELECT file_path, count(DISTINCT fetched_at) AS versions, max(n) AS copies,
         min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
  FROM per_line GROUP BY file_path
)
SELECT file_path, TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS chart_date,
       CAST(versions AS BIGINT) AS versions, CAST(copies AS BIGINT) AS copies, first_fetched, last_fetched,
       CAST(date_diff('day', TRY_CAST(string_split(file_path, '/')[2] AS DATE), CAST(first_fetched AS DATE)) AS INTEGER) AS lag_days,
       date_diff('day', TRY_CAST(string_split(file_path, '/')[2] AS DATE), CAST(first_fetched AS DATE)) >= 3 AS late
FROM per_file"""

