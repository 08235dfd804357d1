"""What regions and artists have in common: shared tracks of regions, and artists
on the same tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.analytics import FILTERED_FACTS_CTE, facts_for, track_streams
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue


def region_similarity_of(facts: DataFrame) -> DataFrame:
    """For every pair of regions, the number of shared tracks and the part of their
    streams that goes to the same tracks (1 if they divide their streams alike).
    Streams are summed per region and track before the pairs are made, so a track
    gives one row for each pair of regions that chart it."""
    per = facts.where(F.col("stream_count") > 0).groupBy("region", "track_id").agg(F.sum("stream_count").alias("streams"))
    totals = per.groupBy("region").agg(F.sum("streams").alias("total"))
    shares = per.join(totals, "region").select("track_id", "region", (F.col("streams") / F.col("total")).alias("share"))
    a, b = (shares.select("track_id", F.col("region").alias(f"region_{x}"), F.col("share").alias(f"share_{x}")) for x in "ab")
    shared = a.join(b, "track_id").where("region_a < region_b").groupBy("region_a", "region_b").agg(
        F.count("*").alias("shared_tracks"), F.sum(F.least("share_a", "share_b")).alias("overlap")
    )
    # The result has a row for each pair anyway, so the list of regions is small beside it.
    regions = totals.agg(F.sort_array(F.collect_list("region")).alias("all")).select("all", F.posexplode("all").alias("i", "region_a"))
    pairs = regions.select("region_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("region_b"))
    out = pairs.join(shared, ["region_a", "region_b"], "left")
    return out.select("region_a", "region_b", F.coalesce("shared_tracks", F.lit(0)).alias("shared_tracks"), F.coalesce("overlap", F.lit(0.0)).alias("overlap"))


def artist_collaborations_of(facts: DataFrame, bridge: DataFrame, artists: DataFrame) -> DataFrame:
    """Pairs of artists on the same charted tracks, with those tracks' number and
    streams, and the artists' least names."""
    links = bridge.select("track_id", "artist_id").distinct()
    a = track_streams(facts).join(links.withColumnRenamed("artist_id", "artist_a"), "track_id")
    pairs = a.join(links.withColumnRenamed("artist_id", "artist_b"), "track_id").where("artist_a < artist_b")
    pairs = pairs.groupBy("artist_a", "artist_b").agg(F.count("*").alias("tracks"), F.sum("streams").cast("bigint").alias("streams"))
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    for x in "ab":
        pairs = pairs.join(names.select(F.col("artist_id").alias(f"artist_{x}"), F.col("name").alias(f"name_{x}")), f"artist_{x}", "left")
    return pairs.select("artist_a", "artist_b", "name_a", "name_b", "tracks", "streams")


def region_similarity(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """How alike each pair of regions listens."""
    return region_similarity_of(facts_for(spark, tables_dir, **filters))


def artist_collaborations(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Which artists chart together, on which number of tracks and with how many streams."""
    cat = Catalogue.of(spark, tables_dir)
    return artist_collaborations_of(facts_for(spark, tables_dir, **filters), cat.bridge(), cat.artists())


# Reference SQL (DuckDB, raw tables as views under their names).
REGION_SIMILARITY_SQL = "WITH " + FILTERED_FACTS_CTE + r""",
per AS (SELECT region, track_id, sum(stream_count) AS s FROM ff WHERE stream_count > 0 GROUP BY ALL),
shares AS (SELECT region, track_id, s / sum(s) OVER (PARTITION BY region) AS share FROM per),
regions AS (SELECT DISTINCT region FROM per)
SELECT a.region AS region_a, b.region AS region_b,
       (SELECT count(*) FROM shares x JOIN shares y USING (track_id) WHERE x.region = a.region AND y.region = b.region) AS shared_tracks,
       (SELECT coalesce(sum(least(x.share, y.share)), 0) FROM shares x JOIN shares y USING (track_id)
        WHERE x.region = a.region AND y.region = b.region) AS overlap
FROM regions a JOIN regions b ON a.region < b.region"""

ARTIST_COLLABORATIONS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + r""",
ts AS (SELECT track_id, sum(stream_count) AS streams FROM ff GROUP BY track_id),
names AS (SELECT artist_id, min(name) AS name FROM artists_acc GROUP BY artist_id)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, any_value(na.name) AS name_a, any_value(nb.name) AS name_b,
       count(*) AS tracks, CAST(sum(ts.streams) AS BIGINT) AS streams
FROM ts JOIN bridge_acc a USING (track_id) JOIN bridge_acc b ON b.track_id = ts.track_id AND a.artist_id < b.artist_id
LEFT JOIN names na ON na.artist_id = a.artist_id LEFT JOIN names nb ON nb.artist_id = b.artist_id
GROUP BY a.artist_id, b.artist_id"""
