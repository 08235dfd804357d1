"""Dashboard analyses over the accepted chart facts.

Popularity is summed `stream_count`.  Facts of the regions in
`exclude_regions` (by default the all-regions chart, 'global') are left out,
compared exactly; optional date range and region filters narrow the facts.
Every ranking sums per track first, so later joins see one row per track,
and names are attached with a left join after the top rows are chosen, so
a track or artist without a loaded name keeps its streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue
from chartloom.operators.charts import CHART_FACTS_CTE, chart_facts, chart_rows, normalize_lines
from chartloom.operators.loading import TRACK_CHART, split_rows
from chartloom.sources.charts import latest_chart_lines
from chartloom.sources.tables import read_table
from chartloom.operators.fansite import ACCEPTED_FANSITE_CTE, FanSite

DEFAULT_EXCLUDED = ("global",)


def filter_facts(facts: DataFrame, exclude_regions=DEFAULT_EXCLUDED, date_from=None, date_to=None, regions=None) -> DataFrame:
    """Drop excluded regions, then apply the optional region and date-range filters."""
    cond = F.lit(True)
    if exclude_regions:
        cond = cond & ~F.col("region").isin(list(exclude_regions))
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if date_from is not None:
        cond = cond & (F.col("chart_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("chart_date") <= F.lit(date_to).cast("date"))
    return facts.where(cond)


def facts_for(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Accepted facts; landed copies of a line are identical facts, so only
    the fact de-duplication runs."""
    return filter_facts(chart_facts(chart_rows(spark, tables_dir, drop_copies=False)), **filters)


def streams_by_region_of(facts: DataFrame) -> DataFrame:
    """Total streams and fact count per region."""
    return facts.groupBy("region").agg(
        F.sum("stream_count").cast("bigint").alias("streams"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def daily_streams_by_region_of(facts: DataFrame) -> DataFrame:
    """Streams and distinct tracks per region and chart date."""
    return facts.groupBy("region", "chart_date").agg(
        F.sum("stream_count").cast("bigint").alias("streams"), F.countDistinct("track_id").cast("bigint").alias("tracks")
    )


def track_streams(facts: DataFrame) -> DataFrame:
    """Summed streams per track."""
    return facts.groupBy("track_id").agg(F.sum("stream_count").cast("bigint").alias("streams"))


def _least_names(named: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Least name per id, for the ids in `wanted` only (a top-k list, broadcast
    because `limit` bounds it)."""
    return (
        named.join(F.broadcast(wanted.select(key)), key, "left_semi")
        .groupBy(key)
        .agg(F.min("name").alias("name"))
    )


def top_tracks_of(facts: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k most streamed tracks, ties to the lower id, names attached afterwards."""
    top = track_streams(facts).orderBy(F.desc("streams"), F.asc("track_id")).limit(k)
    names = _least_names(tracks, "track_id", top)
    ranked = top.join(names, "track_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("streams"), F.asc("track_id"))).cast("int")
    )
    return ranked.select("rank", "track_id", "name", "streams")


def top_tracks_by_region_of(facts: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """Top k per region.  The filter on row_number lets Spark insert a
    per-group limit before the shuffle, so each task forwards at most k rows
    per region however large a region is."""
    per = facts.groupBy("region", "track_id").agg(F.sum("stream_count").cast("bigint").alias("streams"))
    w = Window.partitionBy("region").orderBy(F.desc("streams"), F.asc("track_id"))
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = tracks.join(top.select("track_id").distinct(), "track_id", "left_semi").groupBy("track_id").agg(
        F.min("name").alias("name")
    )
    return top.join(names, "track_id", "left").select("region", "rank", "track_id", "name", "streams")


def top_artists_of(facts: DataFrame, bridge: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Every artist on a track gets the track's full streams."""
    links = bridge.select("track_id", "artist_id").distinct()
    per_artist = track_streams(facts).join(links, "track_id").groupBy("artist_id").agg(
        F.sum("streams").cast("bigint").alias("streams"), F.count(F.lit(1)).cast("bigint").alias("tracks")
    )
    top = per_artist.orderBy(F.desc("streams"), F.asc("artist_id")).limit(k)
    names = _least_names(artists, "artist_id", top)
    ranked = top.join(names, "artist_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("streams"), F.asc("artist_id"))).cast("int")
    )
    return ranked.select("rank", "artist_id", "name", "streams", "tracks")


def _tag_links(tags: DataFrame) -> DataFrame:
    return tags.select("track_id", F.col("tags").alias("tag")).distinct()


def genre_stream_share_of(facts: DataFrame, tags: DataFrame) -> DataFrame:
    """A tag's streams sum over its distinct tracks; its share divides by the
    sum over all tags, so untagged tracks are left out and shares sum to 1."""
    per_tag = track_streams(facts).join(_tag_links(tags), "track_id").groupBy("tag").agg(
        F.sum("streams").cast("bigint").alias("streams")
    )
    total = per_tag.agg(F.sum("streams")).scalar()
    share = F.try_divide(F.col("streams").cast("double"), total.cast("double"))
    return per_tag.select("tag", "streams", share.alias("share"))


def genre_share_by_region_of(facts: DataFrame, tags: DataFrame) -> DataFrame:
    """Each tag's share of each region's tagged streams."""
    per = facts.groupBy("region", "track_id").agg(F.sum("stream_count").alias("streams"))
    per_tag = (
        per.join(_tag_links(tags), "track_id")
        .groupBy("region", "tag")
        .agg(F.sum("streams").cast("bigint").alias("streams"))
        .where(F.col("streams") > 0)
    )
    totals = per_tag.groupBy("region").agg(F.sum("streams").alias("total"))
    share = F.try_divide(F.col("streams").cast("double"), F.col("total").cast("double"))
    return per_tag.join(totals, "region").select("region", "tag", "streams", share.alias("share"))


def label_share_of(lines: DataFrame, **filters) -> DataFrame:
    """Each record label's (the chart line's `source`) share of a region's
    streams.  Facts are the accepted chart facts with their label, each
    distinct (fact, label) once, filtered like the other analyses."""
    rows = normalize_lines(latest_chart_lines(lines, drop_copies=False), extra=("source",))
    accepted, _ = split_rows(rows.select("source", *TRACK_CHART.columns), TRACK_CHART, keep=("source",))
    facts = filter_facts(accepted.distinct(), **filters)
    per_label = facts.groupBy("region", F.col("source").alias("label")).agg(F.sum("stream_count").cast("bigint").alias("streams"))
    totals = per_label.groupBy("region").agg(F.sum("streams").alias("total"))
    share = F.try_divide(F.col("streams").cast("double"), F.col("total").cast("double"))
    return per_label.join(totals, "region").select("region", "label", "streams", share.alias("share"))


def label_share(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Record-label shares of streams per region."""
    return label_share_of(read_table(spark, tables_dir, "chart_lines"), **filters)


def streams_by_region(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Streams per chart region, the dashboard's country view."""
    return streams_by_region_of(facts_for(spark, tables_dir, **filters))


def daily_streams_by_region(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Daily streams per region, the country view's time series."""
    return daily_streams_by_region_of(facts_for(spark, tables_dir, **filters))


def top_tracks(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    """The ten most streamed tracks with names."""
    return top_tracks_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir).tracks(), k)


def top_tracks_by_region(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    """The ten most streamed tracks of each region."""
    return top_tracks_by_region_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir).tracks(), k)


def top_artists(spark: SparkSession, tables_dir: str, k: int = 10, **filters) -> DataFrame:
    """The ten most streamed artists, each credited with its tracks' full streams."""
    cat = Catalogue.of(spark, tables_dir)
    return top_artists_of(facts_for(spark, tables_dir, **filters), cat.bridge(), cat.artists(), k)


def genre_stream_share(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Each tag's share of tagged streams."""
    return genre_stream_share_of(facts_for(spark, tables_dir, **filters), FanSite.of(spark, tables_dir).tags())


def genre_share_by_region(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Each tag's share of tagged streams within each region."""
    return genre_share_by_region_of(facts_for(spark, tables_dir, **filters), FanSite.of(spark, tables_dir).tags())


# Reference SQL (DuckDB, raw tables as views under their names).
FILTERED_FACTS_CTE = CHART_FACTS_CTE + r""",
ff AS (SELECT * FROM facts WHERE region NOT IN ('global'))"""

STREAMS_BY_REGION_SQL = "WITH " + FILTERED_FACTS_CTE + r"""
SELECT region, CAST(sum(stream_count) AS BIGINT) AS streams, CAST(count(*) AS BIGINT) AS lines
FROM ff GROUP BY region"""

DAILY_STREAMS_BY_REGION_SQL = "WITH " + FILTERED_FACTS_CTE + r"""
SELECT region, chart_date, CAST(sum(stream_count) AS BIGINT) AS streams, CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM ff GROUP BY region, chart_date"""

TOP_TRACKS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
ts AS (SELECT track_id, CAST(sum(stream_count) AS BIGINT) AS streams FROM ff GROUP BY track_id),
top AS (SELECT * FROM ts ORDER BY streams DESC, track_id ASC LIMIT 10),
names AS (SELECT track_id, min(name) AS name FROM tracks_acc GROUP BY track_id)
SELECT CAST(row_number() OVER (ORDER BY t.streams DESC, t.track_id ASC) AS INTEGER) AS rank, t.track_id, n.name, t.streams
FROM top t LEFT JOIN names n USING (track_id)"""

TOP_TRACKS_BY_REGION_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
ts AS (SELECT region, track_id, CAST(sum(stream_count) AS BIGINT) AS streams FROM ff GROUP BY region, track_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY streams DESC, track_id ASC) AS INTEGER) AS rank FROM ts),
names AS (SELECT track_id, min(name) AS name FROM tracks_acc GROUP BY track_id)
SELECT r.region, r.rank, r.track_id, n.name, r.streams
FROM ranked r LEFT JOIN names n USING (track_id) WHERE r.rank <= 10"""

TOP_ARTISTS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
ts AS (SELECT track_id, sum(stream_count) AS streams FROM ff GROUP BY track_id),
links AS (SELECT DISTINCT track_id, artist_id FROM bridge_acc),
per_artist AS (
  SELECT l.artist_id, CAST(sum(ts.streams) AS BIGINT) AS streams, CAST(count(*) AS BIGINT) AS tracks
  FROM ts JOIN links l USING (track_id) GROUP BY l.artist_id
),
top AS (SELECT * FROM per_artist ORDER BY streams DESC, artist_id ASC LIMIT 10),
names AS (SELECT artist_id, min(name) AS name FROM artists_acc GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY t.streams DESC, t.artist_id ASC) AS INTEGER) AS rank, t.artist_id, n.name, t.streams, t.tracks
FROM top t LEFT JOIN names n USING (artist_id)"""

GENRE_STREAM_SHARE_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_FANSITE_CTE + r""",
ts AS (SELECT track_id, sum(stream_count) AS streams FROM ff GROUP BY track_id),
per_tag AS (
  SELECT t.tags AS tag, CAST(sum(ts.streams) AS BIGINT) AS streams
  FROM ts JOIN (SELECT DISTINCT track_id, tags FROM tags_acc) t USING (track_id) GROUP BY t.tags
)
SELECT tag, streams, CAST(streams AS DOUBLE) / CAST(sum(streams) OVER () AS DOUBLE) AS share FROM per_tag"""

GENRE_SHARE_BY_REGION_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_FANSITE_CTE + r""",
ts AS (SELECT region, track_id, sum(stream_count) AS streams FROM ff GROUP BY region, track_id),
per_tag AS (
  SELECT ts.region, t.tags AS tag, CAST(sum(ts.streams) AS BIGINT) AS streams
  FROM ts JOIN (SELECT DISTINCT track_id, tags FROM tags_acc) t USING (track_id) GROUP BY ts.region, t.tags
  HAVING sum(ts.streams) > 0
)
SELECT region, tag, streams, CAST(streams AS DOUBLE) / CAST(sum(streams) OVER (PARTITION BY region) AS DOUBLE) AS share FROM per_tag"""

LABEL_SHARE_SQL = "WITH " + CHART_FACTS_CTE + r""",
labelled AS (
  SELECT DISTINCT source, track_id, now_rank, peak_rank, previous_rank, total_days_on_chart, stream_count, region, chart_date
  FROM chart_rows
  WHERE nullif(track_id, '') IS NOT NULL AND now_rank IS NOT NULL AND peak_rank IS NOT NULL
    AND previous_rank IS NOT NULL AND total_days_on_chart IS NOT NULL AND stream_count IS NOT NULL
    AND nullif(region, '') IS NOT NULL AND chart_date IS NOT NULL AND region NOT IN ('global')
),
per_label AS (SELECT region, source AS label, CAST(sum(stream_count) AS BIGINT) AS streams FROM labelled GROUP BY region, source)
SELECT region, label, streams, CAST(streams AS DOUBLE) / CAST(sum(streams) OVER (PARTITION BY region) AS DOUBLE) AS share FROM per_label"""
