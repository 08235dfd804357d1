"""Flattening of catalogue documents into the staged entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.loading import ALBUM, ARTIST, TRACK, TRACK_ARTIST, accepted_rows
from chartloom.sources.catalogue import catalogue_docs, parse_documents


def _kind(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(F.col("kind") == kind)


def flatten_track_of(parsed: DataFrame) -> DataFrame:
    """One row per track document; no de-duplication by id, so versions of
    one track give several rows."""
    return _kind(parsed, "track").select(
        "object_key",
        "run_date",
        F.col("id").alias("track_id"),
        "album_id",
        "name",
        F.col("duration_ms").cast("bigint"),
    )


def flatten_album_of(parsed: DataFrame) -> DataFrame:
    """One row per album document; the release date stays text as given."""
    return _kind(parsed, "album").select(
        "object_key",
        "run_date",
        F.col("id").alias("album_id"),
        "name",
        F.col("total_tracks").cast("int"),
        "album_type",
        "release_date",
        "release_date_precision",
    )


def flatten_artist_of(parsed: DataFrame) -> DataFrame:
    """One row per artist document: id, name and type as given."""
    return _kind(parsed, "artist").select(
        "object_key", "run_date", F.col("id").alias("artist_id"), "name", "type"
    )


def bridge_of(parsed: DataFrame) -> DataFrame:
    """One (track_id, artist_id) row per element of a track document's
    artists list, with the document's run date; an empty or missing list
    gives none, and list position is not kept."""
    return _kind(parsed, "track").select(
        "run_date", F.col("id").alias("track_id"), F.explode("artist_ids").alias("artist_id")
    )


def referenced_ids_of(parsed: DataFrame) -> DataFrame:
    """Distinct (kind, id) of the albums and artists track documents name."""
    tracks = _kind(parsed, "track")
    albums = tracks.select(F.lit("album").alias("kind"), F.col("album_id").alias("id"))
    artists = tracks.select(F.lit("artist").alias("kind"), F.explode("artist_ids").alias("id"))
    refs = albums.unionByName(artists)
    return refs.where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def parsed_docs(spark: SparkSession, tables_dir: str, kinds=None) -> DataFrame:
    """Distinct landed documents, optionally of some kinds, parsed with the declared schema."""
    return parse_documents(catalogue_docs(spark, tables_dir, kinds))


def flatten_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed track document."""
    return flatten_track_of(parsed_docs(spark, tables_dir, ("track",)))


def flatten_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed album document, release date as text."""
    return flatten_album_of(parsed_docs(spark, tables_dir, ("album",)))


def flatten_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed artist document."""
    return flatten_artist_of(parsed_docs(spark, tables_dir, ("artist",)))


def track_artist_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bridge row per listed artist of each track document."""
    return bridge_of(parsed_docs(spark, tables_dir, ("track",))).select("track_id", "artist_id")


def referenced_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album and artist ids named by landed track documents."""
    return referenced_ids_of(parsed_docs(spark, tables_dir, ("track",)))


class Catalogue:
    """Accepted rows of the track, album, artist and bridge tables as the
    typed load would hold them (without the id column).  Each reads only the
    documents of its kind."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "Catalogue":
        return cls(spark, tables_dir)

    def parsed(self, kind: str) -> DataFrame:
        return parse_documents(catalogue_docs(self.spark, self.tables_dir, (kind,)))

    def tracks(self) -> DataFrame:
        return accepted_rows(flatten_track_of(self.parsed("track")).select(*TRACK.columns), TRACK)

    def albums(self) -> DataFrame:
        return accepted_rows(flatten_album_of(self.parsed("album")).select(*ALBUM.columns), ALBUM)

    def artists(self) -> DataFrame:
        return accepted_rows(flatten_artist_of(self.parsed("artist")).select(*ARTIST.columns), ARTIST)

    def bridge(self) -> DataFrame:
        return accepted_rows(bridge_of(self.parsed("track")).select(*TRACK_ARTIST.columns), TRACK_ARTIST)


def catalogue_versions_of(cat: Catalogue) -> DataFrame:
    """Ids whose accepted, de-duplicated rows number two or more, with the
    count and their distinct names in code-point order."""
    rows = (
        cat.tracks().select(F.lit("track").alias("kind"), F.col("track_id").alias("id"), "name")
        .unionByName(cat.albums().select(F.lit("album").alias("kind"), F.col("album_id").alias("id"), "name"))
        .unionByName(cat.artists().select(F.lit("artist").alias("kind"), F.col("artist_id").alias("id"), "name"))
    )
    grouped = rows.groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("versions"), F.sort_array(F.collect_set("name")).alias("names")
    )
    return grouped.where(F.col("versions") >= 2).select("kind", "id", F.col("versions").cast("bigint"), "names")


def catalogue_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids loaded in more than one differing version."""
    return catalogue_versions_of(Catalogue.of(spark, tables_dir))


# Reference SQL (DuckDB, raw tables as views under their names).
CATALOGUE_ROWS_CTE = r"""
cat_docs AS (SELECT DISTINCT object_key, kind, run_date, payload FROM catalogue_docs),
track_docs AS (
  SELECT object_key, run_date,
    json_extract_string(payload, '$.id') AS track_id,
    json_extract_string(payload, '$.album.id') AS album_id,
    json_extract_string(payload, '$.name') AS name,
    CASE WHEN json_type(payload, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(payload, '$.duration_ms') AS BIGINT) END AS duration_ms,
    CASE WHEN json_type(payload, '$.artists') = 'ARRAY' THEN json_extract_string(payload, '$.artists[*].id') END AS artist_ids
  FROM cat_docs WHERE kind = 'track'
),
album_docs AS (
  SELECT object_key, run_date,
    json_extract_string(payload, '$.id') AS album_id,
    json_extract_string(payload, '$.name') AS name,
    CASE WHEN json_type(payload, '$.total_tracks') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(payload, '$.total_tracks') AS INTEGER) END AS total_tracks,
    json_extract_string(payload, '$.album_type') AS album_type,
    json_extract_string(payload, '$.release_date') AS release_date,
    json_extract_string(payload, '$.release_date_precision') AS release_date_precision
  FROM cat_docs WHERE kind = 'album'
),
artist_docs AS (
  SELECT object_key, run_date,
    json_extract_string(payload, '$.id') AS artist_id,
    json_extract_string(payload, '$.name') AS name,
    json_extract_string(payload, '$.type') AS type
  FROM cat_docs WHERE kind = 'artist'
),
bridge_rows AS (
  SELECT run_date, track_id, unnest(artist_ids) AS artist_id FROM track_docs
)"""

ACCEPTED_CATALOGUE_CTE = CATALOGUE_ROWS_CTE + r""",
tracks_acc AS (
  SELECT DISTINCT track_id, album_id, name, duration_ms FROM track_docs
  WHERE nullif(track_id, '') IS NOT NULL AND nullif(album_id, '') IS NOT NULL
    AND nullif(name, '') IS NOT NULL AND duration_ms IS NOT NULL
),
albums_typed AS (
  SELECT *, CASE WHEN substr(release_date, 1, 4) <> '0000' THEN TRY_CAST(
      CASE WHEN regexp_full_match(release_date, '[0-9]{4}') THEN release_date || '-01-01'
           WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN release_date || '-01'
           WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN release_date END AS DATE) END AS release_day
  FROM album_docs
),
albums_acc AS (
  SELECT DISTINCT album_id, name, total_tracks, album_type, release_day AS release_date, release_date_precision
  FROM albums_typed
  WHERE nullif(album_id, '') IS NOT NULL AND nullif(name, '') IS NOT NULL AND total_tracks IS NOT NULL
    AND nullif(album_type, '') IS NOT NULL AND release_day IS NOT NULL AND nullif(release_date_precision, '') IS NOT NULL
),
artists_acc AS (
  SELECT DISTINCT artist_id, name, type FROM artist_docs
  WHERE nullif(artist_id, '') IS NOT NULL AND nullif(name, '') IS NOT NULL AND nullif(type, '') IS NOT NULL
),
bridge_acc AS (
  SELECT DISTINCT track_id, artist_id FROM bridge_rows
  WHERE nullif(track_id, '') IS NOT NULL AND nullif(artist_id, '') IS NOT NULL
)"""

FLATTEN_TRACK_SQL = "WITH " + CATALOGUE_ROWS_CTE + r"""
SELECT object_key, run_date, track_id, album_id, name, duration_ms FROM track_docs"""

FLATTEN_ALBUM_SQL = "WITH " + CATALOGUE_ROWS_CTE + r"""
SELECT object_key, run_date, album_id, name, total_tracks, album_type, release_date, release_date_precision FROM album_docs"""

FLATTEN_ARTIST_SQL = "WITH " + CATALOGUE_ROWS_CTE + r"""
SELECT object_key, run_date, artist_id, name, type FROM artist_docs"""

TRACK_ARTIST_BRIDGE_SQL = "WITH " + CATALOGUE_ROWS_CTE + r"""
SELECT track_id, artist_id FROM bridge_rows"""

REFERENCED_IDS_SQL = "WITH " + CATALOGUE_ROWS_CTE + r"""
SELECT DISTINCT kind, id FROM (
  SELECT 'album' AS kind, album_id AS id FROM track_docs
  UNION ALL SELECT 'artist' AS kind, artist_id AS id FROM bridge_rows
) WHERE nullif(id, '') IS NOT NULL"""

CATALOGUE_VERSIONS_SQL = "WITH " + ACCEPTED_CATALOGUE_CTE + r""",
named AS (
  SELECT 'track' AS kind, track_id AS id, name FROM tracks_acc
  UNION ALL SELECT 'album', album_id, name FROM albums_acc
  UNION ALL SELECT 'artist', artist_id, name FROM artists_acc
)
SELECT kind, id, CAST(count(*) AS BIGINT) AS versions, list_sort(list(DISTINCT name)) AS names
FROM named GROUP BY kind, id HAVING count(*) >= 2"""

SCAN_ENTITY_JSON_SQL = r"""
WITH cat_docs AS (SELECT DISTINCT object_key, kind, run_date, payload FROM catalogue_docs)
SELECT object_key, kind, run_date,
  regexp_replace(string_split(object_key, '/')[-1], '\.json$', '') AS requested_id,
  json_extract_string(payload, '$.id') AS id,
  json_extract_string(payload, '$.name') AS name,
  CASE WHEN kind = 'track' AND json_type(payload, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.duration_ms') AS BIGINT) END AS duration_ms,
  CASE WHEN kind = 'track' THEN json_extract_string(payload, '$.album.id') END AS album_id,
  CASE WHEN kind = 'track' AND json_type(payload, '$.artists') = 'ARRAY' THEN json_extract_string(payload, '$.artists[*].id') END AS artist_ids,
  CASE WHEN kind = 'album' AND json_type(payload, '$.total_tracks') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.total_tracks') AS INTEGER) END AS total_tracks,
  CASE WHEN kind = 'album' THEN json_extract_string(payload, '$.album_type') END AS album_type,
  CASE WHEN kind = 'album' THEN json_extract_string(payload, '$.release_date') END AS release_date,
  CASE WHEN kind = 'album' THEN json_extract_string(payload, '$.release_date_precision') END AS release_date_precision,
  CASE WHEN kind = 'artist' THEN json_extract_string(payload, '$.type') END AS type
FROM cat_docs"""
