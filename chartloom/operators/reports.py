"""Run reports over chart dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.charts import CHART_FACTS_CTE, run_counts_of
from chartloom.operators.fetch import NEW_IDS_CTE, new_track_ids
from chartloom.sources.objects import LANDED_KEYS_CTE
from chartloom.sources.tables import read_table


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart date: files, lines, rejected and accepted rows, new ids."""
    return run_counts_of(read_table(spark, tables_dir, "chart_lines"), new_track_ids(spark, tables_dir))


# Reference SQL (DuckDB, raw tables as views under their names).
RUN_COUNTS_SQL = "WITH " + CHART_FACTS_CTE + ", " + LANDED_KEYS_CTE + ", " + NEW_IDS_CTE + r""",
volume AS (SELECT chart_date, count(DISTINCT file_path) AS files, count(*) AS lines FROM chart_rows GROUP BY chart_date),
rejected AS (
  SELECT chart_date, count(*) AS rejected FROM chart_rows
  WHERE nullif(track_id, '') IS NULL OR now_rank IS NULL OR peak_rank IS NULL OR previous_rank IS NULL
     OR total_days_on_chart IS NULL OR stream_count IS NULL OR nullif(region, '') IS NULL OR chart_date IS NULL
  GROUP BY chart_date
),
accepted AS (SELECT chart_date, count(*) AS accepted FROM facts GROUP BY chart_date),
newc AS (SELECT chart_date, count(*) AS new_tracks FROM new_ids GROUP BY chart_date)
SELECT v.chart_date, CAST(v.files AS BIGINT) AS files, CAST(v.lines AS BIGINT) AS lines,
       CAST(coalesce(r.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(a.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(n.new_tracks, 0) AS BIGINT) AS new_tracks
FROM volume v LEFT JOIN rejected r USING (chart_date) LEFT JOIN accepted a USING (chart_date) LEFT JOIN newc n USING (chart_date)"""
