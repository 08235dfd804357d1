"""Charts compared over time: the fastest rising tracks of each day and weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.operators.analytics import FILTERED_FACTS_CTE, facts_for
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue
from chartloom.operators.charts import CHART_FACTS_CTE


def rising_tracks_of(facts: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """For each date, the k tracks whose streams rose most since the calendar day
    before, over the regions that chart them on both days."""
    per = facts.groupBy("region", "track_id", "chart_date").agg(F.sum("stream_count").alias("streams"))
    before = Window.partitionBy("region", "track_id").orderBy("chart_date")
    both = per.withColumns({"last": F.lag("chart_date").over(before), "was": F.lag("streams").over(before)})
    both = both.where(F.col("last") == F.date_sub("chart_date", 1))
    gains = both.groupBy("chart_date", "track_id").agg(
        F.sum(F.col("streams") - F.col("was")).cast("bigint").alias("gain"), F.sum("streams").cast("bigint").alias("streams")
    )
    order = Window.partitionBy("chart_date").orderBy(F.desc("gain"), "track_id")
    top = gains.where(F.col("gain") > 0).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    names = tracks.join(top.select("track_id").distinct(), "track_id", "left_semi").groupBy("track_id").agg(F.min("name").alias("name"))
    return top.join(names, "track_id", "left").select("chart_date", "rank", "track_id", "name", "gain", "streams")


def weekly_charts_of(facts: DataFrame) -> DataFrame:
    """Rank of each track by its streams in a region's week (from Monday), with its rank
    the week before (-1 without one), best rank and number of weeks so far.  Regions
    count in lower case, and facts that are equal then count once."""
    facts = facts.withColumn("region", F.lower("region")).distinct()
    per = facts.groupBy("region", F.trunc("chart_date", "week").alias("week"), "track_id").agg(F.sum("stream_count").cast("bigint").alias("streams"))
    order = Window.partitionBy("region", "week").orderBy(F.desc("streams"), "track_id")
    ranked = per.withColumn("now_rank", F.row_number().over(order).cast("int"))
    weeks = Window.partitionBy("region", "track_id").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("now_rank").over(weeks))
    return ranked.select(
        "region",
        "week",
        "track_id",
        "streams",
        "now_rank",
        F.coalesce(last, F.lit(-1)).alias("previous_rank"),
        F.min("now_rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).cast("int").alias("weeks_on_chart"),
    )


def rising_tracks(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    """The tracks that gained most streams from one day to the next."""
    return rising_tracks_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir).tracks(), k)


def weekly_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly charts of every region, the all-regions chart included."""
    return weekly_charts_of(facts_for(spark, tables_dir, exclude_regions=()))


# Reference SQL (DuckDB, raw tables as views under their names).
RISING_TRACKS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
per AS (SELECT region, track_id, chart_date, sum(stream_count) AS s FROM ff GROUP BY ALL),
gains AS (
  SELECT t.chart_date, t.track_id, CAST(sum(t.s - y.s) AS BIGINT) AS gain, CAST(sum(t.s) AS BIGINT) AS streams
  FROM per t JOIN per y ON y.region = t.region AND y.track_id = t.track_id AND y.chart_date + 1 = t.chart_date GROUP BY ALL
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY chart_date ORDER BY gain DESC, track_id) AS INTEGER) AS rank FROM gains WHERE gain > 0
)
SELECT chart_date, rank, track_id, (SELECT min(name) FROM tracks_acc a WHERE a.track_id = top.track_id) AS name, gain, streams
FROM top WHERE rank <= 10"""

WEEKLY_CHARTS_SQL = "WITH " + CHART_FACTS_CTE + r""",
low AS (SELECT DISTINCT * REPLACE (lower(region) AS region) FROM facts),
per AS (
  SELECT region, CAST(date_trunc('week', chart_date) AS DATE) AS week, track_id, CAST(sum(stream_count) AS BIGINT) AS streams
  FROM low GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, week ORDER BY streams DESC, track_id) AS INTEGER) AS now_rank FROM per)
SELECT r.region, r.week, r.track_id, r.streams, r.now_rank, coalesce(p.now_rank, -1) AS previous_rank,
       min(r.now_rank) OVER so_far AS peak_rank, CAST(count(*) OVER so_far AS INTEGER) AS weeks_on_chart
FROM ranked r LEFT JOIN ranked p ON p.region = r.region AND p.track_id = r.track_id AND p.week + 7 = r.week
WINDOW so_far AS (PARTITION BY r.region, r.track_id ORDER BY r.week)"""
