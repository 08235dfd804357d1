"""Fan-site documents and pages.

Information documents are `{listeners, length, genres, page_url, introduction}`
where `length` may be '' and `genres` a list, '' or [].  Review documents map a
track id to its review list.  Pages are saved HTML, one row per fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions import key_from_object_key, strict_int
from chartloom.sources.tables import read_table

# Information fields read as text: JSON numbers keep their digits, and the
# list-or-'' union of `genres` is resolved afterwards.
INFO_TEXT_SCHEMA = "listeners string, length string, genres string, page_url string, introduction string"
REVIEW_DOC_SCHEMA = "map<string, array<struct<review:string, date:string, likes:string>>>"


def info_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed information documents."""
    return read_table(spark, tables_dir, "info_docs").dropDuplicates(["object_key", "run_date"])


def review_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed review documents."""
    return read_table(spark, tables_dir, "review_docs").dropDuplicates(["object_key", "run_date"])


def parse_info(docs: DataFrame) -> DataFrame:
    """One typed row per information document: listeners and length as
    integers (length '' is null), genres as the list given ([] kept, '' null)."""
    j = F.from_json("payload", INFO_TEXT_SCHEMA)
    g = F.col("info.genres")
    genres = F.when(F.ltrim(g).startswith("["), F.from_json(g, "array<string>"))
    return docs.select(
        key_from_object_key("object_key").alias("track_id"), "run_date", j.alias("info")
    ).select(
        "track_id",
        "run_date",
        strict_int(F.col("info.listeners"), "bigint").alias("listeners"),
        strict_int(F.col("info.length"), "bigint").alias("length"),
        genres.alias("genres"),
        F.col("info.page_url").alias("page_url"),
        F.col("info.introduction").alias("introduction"),
        F.col("info.listeners").alias("listeners_text"),
        F.col("info.length").alias("length_text"),
        g.alias("genres_text"),
    )


def scan_info_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every distinct information document."""
    return parse_info(info_docs(spark, tables_dir)).drop("listeners_text", "length_text", "genres_text")


def review_lists(docs: DataFrame) -> DataFrame:
    """(object_key, run_date, track_id, reviews) where track_id is the
    document's first key and reviews its list."""
    m = F.from_json("payload", REVIEW_DOC_SCHEMA)
    with_map = docs.select("object_key", "run_date", m.alias("m"))
    key = F.try_element_at(F.map_keys("m"), F.lit(1))
    return with_map.select("object_key", "run_date", key.alias("track_id"), F.element_at("m", key).alias("reviews"))


def review_entries(docs: DataFrame) -> DataFrame:
    """One row per listed review with its 1-based position, fields as text."""
    return review_lists(docs).select(
        "object_key", "track_id", "run_date", F.posexplode("reviews").alias("p", "r")
    ).select(
        "object_key",
        "track_id",
        "run_date",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("r.review").alias("review"),
        F.col("r.date").alias("date"),
        F.col("r.likes").alias("likes_text"),
    )


def scan_reviews_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed review of every distinct review document, fields as text."""
    return review_entries(review_docs(spark, tables_dir)).select(
        "track_id", "run_date", "pos", "review", "date", strict_int("likes_text", "bigint").alias("likes")
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (track_id, kind, page), the fetch with the latest `fetched_at`
    among fetches that returned HTML, once.  One shuffle on the full page
    key: the first row per key survives, and Spark applies that limit inside
    each map task before the exchange, so repeated fetches of a page cost
    little.  A track with thousands of review pages still spreads over
    many tasks."""
    fetched = pages.where(F.col("html").isNotNull())
    w = Window.partitionBy("track_id", "kind", "page").orderBy(F.col("fetched_at").desc())
    return fetched.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def fan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch with HTML of every landed page."""
    return latest_pages(read_table(spark, tables_dir, "fan_pages"))
