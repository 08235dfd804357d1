"""Data-quality reports over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import chart_date_from_path
from chartloom.operators.analytics import FILTERED_FACTS_CTE, facts_for
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue
from chartloom.sources.tables import read_table


def catalogue_gaps_of(facts: DataFrame, cat: Catalogue) -> DataFrame:
    """Charted tracks the catalogue cannot fully describe: no loaded track
    row, no loaded album for any of its rows, no bridged artist, or bridged
    artists without a loaded artist row.  Streams and chart days show what
    the gap costs the rankings.  Every step aggregates per track before it
    joins, so a track charted everywhere is still one row per join."""
    charted = facts.groupBy("track_id").agg(
        F.countDistinct("chart_date").cast("bigint").alias("days_charted"),
        F.sum("stream_count").cast("bigint").alias("streams"),
    )
    tracks = cat.tracks()
    albums = cat.albums().select("album_id").distinct()
    with_album = tracks.select("track_id", "album_id").distinct().join(albums, "album_id", "left_semi")
    has_track = tracks.select("track_id").distinct().withColumn("has_track", F.lit(True))
    has_album = with_album.select("track_id").distinct().withColumn("has_album", F.lit(True))
    artists = cat.artists().select("artist_id").distinct().withColumn("known", F.lit(1))
    links = (
        cat.bridge()
        .select("track_id", "artist_id")
        .distinct()
        .join(artists, "artist_id", "left")
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("artists"),
            F.count(F.when(F.col("known").isNull(), 1)).cast("bigint").alias("missing_artists"),
        )
    )
    out = charted.join(has_track, "track_id", "left").join(has_album, "track_id", "left").join(links, "track_id", "left")
    zero = F.lit(0).cast("bigint")
    report = out.select(
        "track_id",
        "days_charted",
        "streams",
        F.coalesce("has_track", F.lit(False)).alias("has_track"),
        F.coalesce("has_album", F.lit(False)).alias("has_album"),
        F.coalesce("artists", zero).alias("artists"),
        F.coalesce("missing_artists", zero).alias("missing_artists"),
    )
    return report.where(~F.col("has_track") | ~F.col("has_album") | (F.col("artists") == 0) | (F.col("missing_artists") > 0))


def catalogue_gaps(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Charted tracks the loaded catalogue cannot fully describe."""
    return catalogue_gaps_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir))


def chart_file_gaps_of(lines: DataFrame) -> DataFrame:
    """Regional files that never came: every region that any file names is expected on
    every calendar day from the first to the last chart date.  `unnamed_files` counts
    the day's files without a region, any of which may be the missing one."""
    files = lines.select("file_path").distinct()
    region = F.lower(F.get(F.split(F.substring_index("file_path", "/", -1), "-"), 1))
    files = files.select(F.when(region != "", region).alias("region"), chart_date_from_path("file_path").alias("chart_date"))
    span = files.agg(F.min("chart_date").alias("first"), F.max("chart_date").alias("last"))
    days = span.select(F.sequence("first", "last").alias("days")).scalar()
    expected = files.where("region IS NOT NULL").select("region").distinct().select("region", F.explode(days).alias("chart_date"))
    unnamed = files.where("region IS NULL").groupBy("chart_date").agg(F.count("*").alias("unnamed_files"))
    missing = expected.join(files, ["region", "chart_date"], "left_anti").join(unnamed, "chart_date", "left")
    return missing.select("region", "chart_date", F.coalesce("unnamed_files", F.lit(0)).alias("unnamed_files"))


def chart_file_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional chart files to download again, as they never arrived."""
    return chart_file_gaps_of(read_table(spark, tables_dir, "chart_lines"))


# Reference SQL (DuckDB, raw tables as views under their names).
CATALOGUE_GAPS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
charted AS (
  SELECT track_id, CAST(count(DISTINCT chart_date) AS BIGINT) AS days_charted, CAST(sum(stream_count) AS BIGINT) AS streams
  FROM ff GROUP BY track_id
),
links AS (
  SELECT b.track_id, CAST(count(*) AS BIGINT) AS artists,
         CAST(count(*) FILTER (WHERE b.artist_id NOT IN (SELECT artist_id FROM artists_acc)) AS BIGINT) AS missing_artists
  FROM (SELECT DISTINCT track_id, artist_id FROM bridge_acc) b GROUP BY b.track_id
),
report AS (
  SELECT c.track_id, c.days_charted, c.streams,
    c.track_id IN (SELECT track_id FROM tracks_acc) AS has_track,
    c.track_id IN (SELECT track_id FROM tracks_acc WHERE album_id IN (SELECT album_id FROM albums_acc)) AS has_album,
    coalesce(l.artists, 0) AS artists, coalesce(l.missing_artists, 0) AS missing_artists
  FROM charted c LEFT JOIN links l USING (track_id)
)
SELECT * FROM report WHERE NOT has_track OR NOT has_album OR artists = 0 OR missing_artists > 0"""

CHART_FILE_GAPS_SQL = r"""
WITH files AS (
  SELECT DISTINCT file_path, nullif(lower(string_split(string_split(file_path, '/')[-1], '-')[2]), '') AS region,
         TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS chart_date
  FROM chart_lines
),
days AS (SELECT CAST(unnest(generate_series(min(chart_date), max(chart_date), INTERVAL 1 DAY)) AS DATE) AS chart_date FROM files)
SELECT r.region, d.chart_date, (SELECT count(*) FROM files u WHERE u.region IS NULL AND u.chart_date = d.chart_date) AS unnamed_files
FROM (SELECT DISTINCT region FROM files WHERE region IS NOT NULL) r CROSS JOIN days d
WHERE (r.region, d.chart_date) NOT IN (SELECT (region, chart_date) FROM files WHERE region IS NOT NULL AND chart_date IS NOT NULL)"""
