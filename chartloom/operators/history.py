"""Chart history over the accepted facts: how the charts move from one chart
date to the next, how widely artists chart, and each track's trajectory in a
region.  Facts are filtered as in the dashboard analyses (the all-regions
chart left out by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.operators.analytics import FILTERED_FACTS_CTE, facts_for
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue
from chartloom.operators.fansite import ACCEPTED_FANSITE_CTE, FanSite


def chart_entries_of(facts: DataFrame) -> DataFrame:
    """Per region and chart date: tracks on the chart, entries (tracks not on
    the region's previous chart; every track on a region's first chart),
    re-entries (entries that charted there before) and exits (tracks of the
    previous chart missing from this one).  "Previous" is the region's
    previous chart date present in the facts, so a missing day is skipped,
    not counted as a chart with no tracks.  Windows partition by region and
    track, and by region over distinct dates only."""
    presence = facts.select("region", "chart_date", "track_id").distinct()
    by_region = Window.partitionBy("region").orderBy("chart_date")
    dates = presence.select("region", "chart_date").distinct().select(
        "region",
        "chart_date",
        F.lag("chart_date").over(by_region).alias("prev_date"),
        F.lead("chart_date").over(by_region).alias("next_date"),
    )
    by_track = Window.partitionBy("region", "track_id").orderBy("chart_date")
    runs = presence.select(
        "region",
        "chart_date",
        "track_id",
        F.lag("chart_date").over(by_track).alias("t_prev"),
        F.lead("chart_date").over(by_track).alias("t_next"),
    ).join(dates, ["region", "chart_date"])
    entered = F.col("prev_date").isNull() | ~F.col("t_prev").eqNullSafe(F.col("prev_date"))
    re_entered = F.col("t_prev").isNotNull() & ~F.col("t_prev").eqNullSafe(F.col("prev_date"))
    per_date = runs.groupBy("region", "chart_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"),
        F.count(F.when(entered, 1)).cast("bigint").alias("entries"),
        F.count(F.when(re_entered, 1)).cast("bigint").alias("re_entries"),
    )
    exits = (
        runs.where(F.col("next_date").isNotNull() & ~F.col("t_next").eqNullSafe(F.col("next_date")))
        .groupBy("region", F.col("next_date").alias("chart_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("exits"))
    )
    return per_date.join(exits, ["region", "chart_date"], "left").select(
        "region", "chart_date", "tracks", "entries", "re_entries", F.coalesce("exits", F.lit(0).cast("bigint")).alias("exits")
    )


def artist_region_reach_of(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per artist and chart date: regions where any of its tracks charted,
    its best rank there, and the streams of its tracks (each artist credited
    with a track's full streams)."""
    links = bridge.select("track_id", "artist_id").distinct()
    joined = facts.select("region", "chart_date", "track_id", "now_rank", "stream_count").join(links, "track_id")
    return joined.groupBy("artist_id", "chart_date").agg(
        F.countDistinct("region").cast("bigint").alias("regions"),
        F.min("now_rank").cast("int").alias("best_rank"),
        F.sum("stream_count").cast("bigint").alias("streams"),
    )


def rank_trajectory_of(facts: DataFrame) -> DataFrame:
    """Per region and track: first and last chart date, distinct chart dates,
    best rank reached, the best landed peak rank and the most landed days on
    chart (to check the landed history fields), and total streams."""
    return facts.groupBy("region", "track_id").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.countDistinct("chart_date").cast("bigint").alias("days_charted"),
        F.min("now_rank").cast("int").alias("best_rank"),
        F.min("peak_rank").cast("int").alias("best_peak_rank"),
        F.max("total_days_on_chart").cast("int").alias("max_days_on_chart"),
        F.sum("stream_count").cast("bigint").alias("streams"),
    )


def tag_trends_of(facts: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag and chart date: streams of its tracks that day, the number of
    those tracks, and its share of the day's tagged streams.  Streams are
    summed per (date, track) before the tag join."""
    per_day = facts.groupBy("chart_date", "track_id").agg(F.sum("stream_count").alias("streams"))
    links = tags.select("track_id", F.col("tags").alias("tag")).distinct()
    per_tag = per_day.join(links, "track_id").groupBy("tag", "chart_date").agg(
        F.sum("streams").cast("bigint").alias("streams"), F.count(F.lit(1)).cast("bigint").alias("tracks")
    )
    totals = per_tag.groupBy("chart_date").agg(F.sum("streams").alias("total"))
    share = F.try_divide(F.col("streams").cast("double"), F.col("total").cast("double"))
    return per_tag.join(totals, "chart_date").select("tag", "chart_date", "streams", "tracks", share.alias("share"))


def tag_trends(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Daily streams and share of each genre tag."""
    return tag_trends_of(facts_for(spark, tables_dir, **filters), FanSite.of(spark, tables_dir).tags())


def chart_entries(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Entries, re-entries and exits per region and chart date."""
    return chart_entries_of(facts_for(spark, tables_dir, **filters))


def artist_region_reach(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Regions, best rank and streams per artist and chart date."""
    return artist_region_reach_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir).bridge())


def rank_trajectory(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Chart history of each track in each region."""
    return rank_trajectory_of(facts_for(spark, tables_dir, **filters))


# Reference SQL (DuckDB, raw tables as views under their names).
CHART_ENTRIES_SQL = "WITH " + FILTERED_FACTS_CTE + r""",
presence AS (SELECT DISTINCT region, chart_date, track_id FROM ff),
rdates AS (
  SELECT region, chart_date,
    lag(chart_date) OVER (PARTITION BY region ORDER BY chart_date) AS prev_date,
    lead(chart_date) OVER (PARTITION BY region ORDER BY chart_date) AS next_date
  FROM (SELECT DISTINCT region, chart_date FROM presence)
),
runs AS (
  SELECT p.region, p.chart_date, p.track_id, r.prev_date, r.next_date,
    lag(p.chart_date) OVER (PARTITION BY p.region, p.track_id ORDER BY p.chart_date) AS t_prev,
    lead(p.chart_date) OVER (PARTITION BY p.region, p.track_id ORDER BY p.chart_date) AS t_next
  FROM presence p JOIN rdates r USING (region, chart_date)
),
per_date AS (
  SELECT region, chart_date, CAST(count(*) AS BIGINT) AS tracks,
    CAST(count(*) FILTER (WHERE prev_date IS NULL OR t_prev IS DISTINCT FROM prev_date) AS BIGINT) AS entries,
    CAST(count(*) FILTER (WHERE t_prev IS NOT NULL AND t_prev IS DISTINCT FROM prev_date) AS BIGINT) AS re_entries
  FROM runs GROUP BY region, chart_date
),
exits AS (
  SELECT region, next_date AS chart_date, CAST(count(*) AS BIGINT) AS exits FROM runs
  WHERE next_date IS NOT NULL AND t_next IS DISTINCT FROM next_date GROUP BY region, next_date
)
SELECT p.region, p.chart_date, p.tracks, p.entries, p.re_entries, coalesce(e.exits, 0) AS exits
FROM per_date p LEFT JOIN exits e USING (region, chart_date)"""

ARTIST_REGION_REACH_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r"""
SELECT l.artist_id, f.chart_date, CAST(count(DISTINCT f.region) AS BIGINT) AS regions,
       CAST(min(f.now_rank) AS INTEGER) AS best_rank, CAST(sum(f.stream_count) AS BIGINT) AS streams
FROM ff f JOIN (SELECT DISTINCT track_id, artist_id FROM bridge_acc) l USING (track_id)
GROUP BY l.artist_id, f.chart_date"""

RANK_TRAJECTORY_SQL = "WITH " + FILTERED_FACTS_CTE + r"""
SELECT region, track_id, min(chart_date) AS first_date, max(chart_date) AS last_date,
       CAST(count(DISTINCT chart_date) AS BIGINT) AS days_charted, CAST(min(now_rank) AS INTEGER) AS best_rank,
       CAST(min(peak_rank) AS INTEGER) AS best_peak_rank, CAST(max(total_days_on_chart) AS INTEGER) AS max_days_on_chart,
       CAST(sum(stream_count) AS BIGINT) AS streams
FROM ff GROUP BY region, track_id"""

TAG_TRENDS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_FANSITE_CTE + r""",
per_day AS (SELECT chart_date, track_id, sum(stream_count) AS streams FROM ff GROUP BY chart_date, track_id),
per_tag AS (
  SELECT t.tags AS tag, d.chart_date, CAST(sum(d.streams) AS BIGINT) AS streams, CAST(count(*) AS BIGINT) AS tracks
  FROM per_day d JOIN (SELECT DISTINCT track_id, tags FROM tags_acc) t USING (track_id) GROUP BY t.tags, d.chart_date
)
SELECT tag, chart_date, streams, tracks,
       CAST(streams AS DOUBLE) / CAST(sum(streams) OVER (PARTITION BY chart_date) AS DOUBLE) AS share
FROM per_tag"""
