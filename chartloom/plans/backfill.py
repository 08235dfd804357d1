"""Working through a backlog of chart dates, one cycle per day in order.

A cycle loads its day's chart facts, notes the tracks that are new on that day and
then stores the date that comes next, so a stopped backfill goes on where it ended."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import chart_date_from_path
from chartloom.operators.charts import CHART_FACTS_CTE, chart_facts, normalize_chart
from chartloom.plans.jobs import chart_lines_for
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import PartitionVersions, RunTable
from chartloom.sources.objects import LANDED_KEYS_CTE, landed_keys_of, object_keys
from chartloom.sources.tables import read_table


def backfill_cycles(spark: SparkSession, tables_dir: str, start: dt.date | None = None, max_days: int | None = None, resume: bool = False) -> DataFrame:
    """One row per calendar day from `start` (by default the earliest chart date) to the
    latest: its chart files, the facts loaded, and the charted tracks that neither had
    landed before `start` nor charted on an earlier day of the backfill.

    A day without files passes with zeros.  `max_days` ends the run early, and `resume`
    continues the last backfill from its stored date; together they give the rows of
    one run."""
    own = Layout(f"{Layout.of(spark, tables_dir).root}/backfill")
    cycles = RunTable(spark, own.state("cycles"))
    paths = read_table(spark, tables_dir, "chart_lines").select("file_path", chart_date_from_path("file_path").alias("day")).distinct()
    files = {r["day"]: r["count"] for r in paths.where("day IS NOT NULL").groupBy("day").count().collect()}  # one row per day
    backfill, day = time.time_ns(), start or min(files, default=None)
    if resume and cycles.present():
        last = cycles.history().orderBy(F.desc("run")).first()
        backfill, start, day = last["backfill"], last["start"], last["next_date"]
    start = start or day
    facts_table, new_tracks = PartitionVersions(spark, own.table("track_chart")), PartitionVersions(spark, own.state(f"new_tracks-{backfill}"))
    landed = landed_keys_of(object_keys(spark, tables_dir)).where((F.col("kind") == "track") & (F.col("last_modified") < F.lit(start)))
    landed = landed.select(F.col("id").alias("track_id"))
    done = []
    while files and day <= max(files) and len(done) != max_days:
        facts = new = 0
        if day in files:
            lines = chart_lines_for(spark, tables_dir, [day])
            facts = facts_table.write(chart_facts(normalize_chart(lines, drop_copies=False)), "chart_date") or 0
            ids = normalize_chart(lines, drop_copies=False).where("track_id <> ''").select("track_id").distinct().join(landed, "track_id", "left_anti")
            earlier = new_tracks.read()
            if earlier is not None:
                ids = ids.join(earlier.where(F.col("day") < F.lit(day)), "track_id", "left_anti")
            new = new_tracks.write(ids.withColumn("day", F.lit(day)), "day") or 0
        done.append((day, files.get(day, 0), facts, new))
        after = day + dt.timedelta(days=1)
        cycles.append(spark.createDataFrame([(backfill, start, *done[-1], after)], "backfill long, start date, run_date date, files long, facts long, new_tracks long, next_date date"))
        day = after
    return spark.createDataFrame(done, "run_date date, files long, facts long, new_tracks long")


# Reference SQL (DuckDB, raw tables as views under their names).
BACKFILL_CYCLES_SQL = "WITH " + CHART_FACTS_CTE + ", " + LANDED_KEYS_CTE + r""",
files AS (SELECT DISTINCT file_path, TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS day FROM chart_lines),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS run_date FROM files),
firsts AS (
  SELECT track_id, min(chart_date) AS day FROM chart_rows WHERE track_id <> ''
    AND track_id NOT IN (SELECT id FROM landed_k WHERE kind = 'track' AND last_modified < (SELECT min(day) FROM files)) GROUP BY track_id
)
SELECT run_date, (SELECT count(*) FROM files WHERE day = run_date) AS files, (SELECT count(*) FROM facts WHERE chart_date = run_date) AS facts,
       (SELECT count(*) FROM firsts WHERE day = run_date) AS new_tracks
FROM days"""
