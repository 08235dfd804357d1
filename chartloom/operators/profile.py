"""Tracks with all that is known of them, and listening by the age of music."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.analytics import FILTERED_FACTS_CTE, facts_for, track_streams
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, Catalogue
from chartloom.operators.fansite import ACCEPTED_FANSITE_CTE, FanSite


def release_dates(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Earliest release date among all albums that a track's rows name."""
    released = albums.groupBy("album_id").agg(F.min("release_date").alias("release_date"))
    return tracks.select("track_id", "album_id").distinct().join(released, "album_id").groupBy("track_id").agg(F.min("release_date").alias("release_date"))


def track_profile_of(facts: DataFrame, cat: Catalogue, site: FanSite) -> DataFrame:
    """One row per charted track.  Every source is brought to one row per track before
    it is joined, so several versions, artists, tags or reviews multiply nothing."""
    charted = facts.groupBy("track_id").agg(
        F.sum("stream_count").cast("bigint").alias("streams"), F.count_distinct("region").alias("regions"), F.min("now_rank").alias("best_rank")
    )
    tracks = cat.tracks()
    names = cat.artists().groupBy("artist_id").agg(F.min("name").alias("artist"))
    known = [
        tracks.groupBy("track_id").agg(F.min("name").alias("name")),
        cat.bridge().join(names, "artist_id").groupBy("track_id").agg(F.sort_array(F.collect_set("artist")).alias("artists")),
        release_dates(tracks, cat.albums()),
        site.tags().groupBy("track_id").agg(F.sort_array(F.collect_set("tags")).alias("tags")),
        site.information().groupBy("track_id").agg(F.max("listeners").alias("listeners")),
        site.reviews().groupBy("track_id").agg(F.count("*").alias("reviews")),
    ]
    for part in known:
        charted = charted.join(part, "track_id", "left")
    none = F.array().cast("array<string>")
    filled = charted.withColumns({"artists": F.coalesce("artists", none), "tags": F.coalesce("tags", none), "reviews": F.coalesce("reviews", F.lit(0))})
    return filled.select("track_id", "name", "artists", "release_date", "tags", "listeners", "reviews", "streams", "regions", "best_rank")


def release_age_streams_of(facts: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Streams and number of charted tracks per release year, null where it isn't known."""
    dated = track_streams(facts).join(release_dates(tracks, albums), "track_id", "left")
    return dated.groupBy(F.year("release_date").alias("release_year")).agg(F.sum("streams").cast("bigint").alias("streams"), F.count("*").alias("tracks"))


def release_age_streams(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """How much listening goes to music of each release year."""
    cat = Catalogue.of(spark, tables_dir)
    return release_age_streams_of(facts_for(spark, tables_dir, **filters), cat.tracks(), cat.albums())


# Reference SQL (DuckDB, raw tables as views under their names).
RELEASED_CTE = r"""
released AS (SELECT t.track_id, min(a.release_date) AS release_date FROM tracks_acc t JOIN albums_acc a USING (album_id) GROUP BY t.track_id)"""

RELEASE_AGE_STREAMS_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + ", " + RELEASED_CTE + r"""
SELECT CAST(year(r.release_date) AS INTEGER) AS release_year, CAST(sum(f.stream_count) AS BIGINT) AS streams, count(DISTINCT f.track_id) AS tracks
FROM ff f LEFT JOIN released r USING (track_id) GROUP BY 1"""

TRACK_PROFILE_SQL = "WITH " + FILTERED_FACTS_CTE + ", " + ACCEPTED_CATALOGUE_CTE + ", " + RELEASED_CTE + ", " + ACCEPTED_FANSITE_CTE + r""",
artist_names AS (SELECT artist_id, min(name) AS name FROM artists_acc GROUP BY artist_id)
SELECT f.track_id, (SELECT min(name) FROM tracks_acc t WHERE t.track_id = f.track_id) AS name,
  coalesce((SELECT list(DISTINCT n.name ORDER BY n.name) FROM bridge_acc b JOIN artist_names n USING (artist_id) WHERE b.track_id = f.track_id), []) AS artists,
  (SELECT min(release_date) FROM released r WHERE r.track_id = f.track_id) AS release_date,
  coalesce((SELECT list(DISTINCT tags ORDER BY tags) FROM tags_acc g WHERE g.track_id = f.track_id), []) AS tags,
  (SELECT max(listeners) FROM information_acc i WHERE i.track_id = f.track_id) AS listeners,
  (SELECT count(*) FROM reviews_acc v WHERE v.track_id = f.track_id) AS reviews,
  f.streams, f.regions, f.best_rank
FROM (
  SELECT track_id, CAST(sum(stream_count) AS BIGINT) AS streams, count(DISTINCT region) AS regions, min(now_rank) AS best_rank FROM ff GROUP BY track_id
) f"""
