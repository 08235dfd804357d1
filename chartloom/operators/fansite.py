"""Flattening of fan-site information and review documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import parse_staged_minute, strict_int
from chartloom.operators.loading import INFORMATION, REVIEWS, TAGS, accepted_rows, split_rows
from chartloom.sources.fansite import info_docs, parse_info, review_docs, review_entries, review_lists


def information_rows(parsed_info: DataFrame) -> DataFrame:
    """One staged information row per document, whatever its tags.  Counts
    stay text as landed, so the typed load can reject a non-integer."""
    return parsed_info.select(
        "track_id",
        "run_date",
        F.col("listeners_text").alias("listeners"),
        F.col("length_text").alias("length"),
        "page_url",
        "introduction",
    )


def tag_rows(parsed_info: DataFrame) -> DataFrame:
    """(track_id, run_date, tags) for each distinct tag of a document; a
    document whose genres is '' or [] gives one null tag."""
    return parsed_info.select("track_id", "run_date", F.explode_outer("genres").alias("tags")).distinct()


def review_rows(docs: DataFrame) -> DataFrame:
    """Entries of each review document, entries identical in
    (review, date, likes) counted once per document; text fields as given."""
    entries = review_entries(docs)
    return entries.dropDuplicates(["object_key", "run_date", "review", "date", "likes_text"]).select(
        "track_id", "run_date", "review", "date", F.col("likes_text").alias("likes")
    )


def staged_review_rows(docs: DataFrame) -> DataFrame:
    """Review rows as staged: only each track's latest document (a later
    file replaces the earlier one), de-duplicated within it."""
    lists = review_lists(docs)
    latest = lists.groupBy("track_id").agg(F.max("run_date").alias("run_date"))
    kept_keys = lists.join(latest, ["track_id", "run_date"], "left_semi").select("object_key", "run_date")
    return review_rows(docs.join(kept_keys, ["object_key", "run_date"], "left_semi"))


def track_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One information row per distinct landed document, whatever its tags."""
    rows = parse_info(info_docs(spark, tables_dir))
    return rows.select("track_id", "listeners", "length", "page_url", "introduction").distinct()


def track_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (track, tag) pairs, a null tag for tagless documents."""
    return tag_rows(parse_info(info_docs(spark, tables_dir))).select("track_id", "tags").distinct()


def flatten_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows of every document, exact repeats within a document once."""
    rows = review_rows(review_docs(spark, tables_dir))
    return rows.select(
        "track_id",
        "run_date",
        "review",
        parse_staged_minute("date").alias("date"),
        strict_int("likes", "bigint").alias("likes"),
    )


class FanSite:
    """Accepted rows of the information, tags and reviews tables as the typed
    load would hold them (without the id column)."""

    def __init__(self, info: DataFrame, reviews: DataFrame):
        self.info = info
        self.review_docs = reviews

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "FanSite":
        return cls(parse_info(info_docs(spark, tables_dir)), review_docs(spark, tables_dir))

    def information(self) -> DataFrame:
        return accepted_rows(information_rows(self.info).select(*INFORMATION.columns), INFORMATION)

    def tags(self) -> DataFrame:
        return accepted_rows(tag_rows(self.info).select(*TAGS.columns), TAGS)

    def reviews(self) -> DataFrame:
        accepted, _ = split_rows(staged_review_rows(self.review_docs).select(*REVIEWS.columns), REVIEWS)
        return accepted


# Reference SQL (DuckDB, raw tables as views under their names).
FANSITE_ROWS_CTE = r"""
info_d AS (SELECT DISTINCT object_key, run_date, payload FROM info_docs),
info_typed AS (
  SELECT track_id, run_date, listeners_text, length_text,
    CASE WHEN regexp_full_match(listeners_text, '-?[0-9]+') THEN TRY_CAST(listeners_text AS BIGINT) END AS listeners,
    CASE WHEN regexp_full_match(length_text, '-?[0-9]+') THEN TRY_CAST(length_text AS BIGINT) END AS length,
    genres, page_url, introduction
  FROM (
    SELECT regexp_replace(string_split(object_key, '/')[-1], '\.json$', '') AS track_id, run_date,
      json_extract_string(payload, '$.listeners') AS listeners_text,
      json_extract_string(payload, '$.length') AS length_text,
      CASE WHEN json_type(payload, '$.genres') = 'ARRAY' THEN json_extract_string(payload, '$.genres[*]') END AS genres,
      json_extract_string(payload, '$.page_url') AS page_url,
      json_extract_string(payload, '$.introduction') AS introduction
    FROM info_d
  )
),
tag_rows AS (
  SELECT DISTINCT track_id, run_date, tags FROM (
    SELECT track_id, run_date, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL::VARCHAR] END) AS tags FROM info_typed
  )
),
rev_d AS (SELECT DISTINCT object_key, run_date, payload FROM review_docs),
rev_lists AS (
  SELECT object_key, run_date, json_keys(payload)[1] AS track_id, json_extract(json_extract(payload, '$.*')[1], '$[*]') AS lst
  FROM rev_d
),
rev_entries AS (
  SELECT object_key, run_date, track_id, pos,
    json_extract_string(e, '$.review') AS review,
    json_extract_string(e, '$.date') AS date,
    json_extract_string(e, '$.likes') AS likes_text
  FROM (SELECT object_key, run_date, track_id, unnest(lst) AS e, generate_subscripts(lst, 1) AS pos FROM rev_lists)
),
rev_rows AS (
  SELECT DISTINCT object_key, run_date, track_id, review, date, likes_text FROM rev_entries
),
rev_latest AS (
  SELECT r.* FROM rev_rows r
  JOIN (SELECT track_id, max(run_date) AS run_date FROM rev_lists GROUP BY track_id) m USING (track_id, run_date)
)"""

ACCEPTED_FANSITE_CTE = FANSITE_ROWS_CTE + r""",
information_acc AS (
  SELECT DISTINCT track_id, listeners, length, page_url, nullif(introduction, '') AS introduction FROM info_typed
  WHERE nullif(track_id, '') IS NOT NULL AND nullif(page_url, '') IS NOT NULL
    AND (nullif(listeners_text, '') IS NULL OR listeners IS NOT NULL)
    AND (nullif(length_text, '') IS NULL OR length IS NOT NULL)
),
tags_acc AS (
  SELECT DISTINCT track_id, tags FROM tag_rows WHERE nullif(track_id, '') IS NOT NULL AND nullif(tags, '') IS NOT NULL
),
reviews_typed AS (
  SELECT track_id, review, date AS date_text, likes_text,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(date AS TIMESTAMP) END AS date,
    CASE WHEN regexp_full_match(likes_text, '-?[0-9]+') THEN TRY_CAST(likes_text AS BIGINT) END AS likes
  FROM rev_latest
),
reviews_acc AS (
  SELECT track_id, review, date, likes FROM reviews_typed
  WHERE nullif(track_id, '') IS NOT NULL AND nullif(review, '') IS NOT NULL
    AND (nullif(date_text, '') IS NULL OR date IS NOT NULL)
    AND (nullif(likes_text, '') IS NULL OR likes IS NOT NULL)
)"""

TRACK_INFORMATION_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT DISTINCT track_id, listeners, length, page_url, introduction FROM info_typed"""

TRACK_TAGS_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT DISTINCT track_id, tags FROM tag_rows"""

SCAN_INFO_JSON_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT track_id, run_date, listeners, length, genres, page_url, introduction FROM info_typed"""

SCAN_REVIEWS_JSON_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT track_id, run_date, CAST(pos AS INTEGER) AS pos, review, date,
  CASE WHEN regexp_full_match(likes_text, '-?[0-9]+') THEN TRY_CAST(likes_text AS BIGINT) END AS likes
FROM rev_entries"""

FLATTEN_REVIEWS_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT track_id, run_date, review,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(date AS TIMESTAMP) END AS date,
  CASE WHEN regexp_full_match(likes_text, '-?[0-9]+') THEN TRY_CAST(likes_text AS BIGINT) END AS likes
FROM rev_rows"""




