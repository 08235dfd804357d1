"""Object listings of the raw bucket: manifests and the ids already landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.sources.tables import read_table

# A landed catalogue document: raw/catalogue/<plural kind>/<id>.json
LANDED_DOCUMENT = r"^raw/catalogue/(tracks|albums|artists)/([^/]+)\.json\z"


def file_manifest_of(objects: DataFrame) -> DataFrame:
    """Objects that are not folder markers, split into prefix and name."""
    key = F.col("object_key")
    return objects.where(~key.endswith("/")).select(
        F.regexp_extract(key, r"^(.*/)", 1).alias("prefix"),
        F.substring_index(key, "/", -1).alias("name"),
        F.col("size").cast("bigint").alias("size"),
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
    )


def landed_keys_of(objects: DataFrame) -> DataFrame:
    """(kind, id, last_modified) of landed catalogue documents, read from
    object names.  Folder markers, '_SUCCESS' and '.tmp' leftovers do not
    match, so no real id is lost for lack of a marker."""
    key = F.col("object_key")
    plural = F.regexp_extract(key, LANDED_DOCUMENT, 1)
    return objects.where(key.rlike(LANDED_DOCUMENT)).select(
        F.regexp_replace(plural, "s$", "").alias("kind"),
        F.regexp_extract(key, LANDED_DOCUMENT, 2).alias("id"),
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
    )


def object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw bucket's object listing."""
    return read_table(spark, tables_dir, "object_keys")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects (not folder markers) split into prefix and name."""
    return file_manifest_of(object_keys(spark, tables_dir))


def landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids already landed, read from object names."""
    return landed_keys_of(object_keys(spark, tables_dir))


# Reference SQL (DuckDB, raw tables as views under their names).
LANDED_KEYS_CTE = r"""
landed_k AS (
  SELECT CASE regexp_extract(object_key, '^raw/catalogue/(tracks|albums|artists)/', 1)
           WHEN 'tracks' THEN 'track' WHEN 'albums' THEN 'album' ELSE 'artist' END AS kind,
         regexp_extract(object_key, '^raw/catalogue/(tracks|albums|artists)/([^/]+)\.json$', 2) AS id,
         last_modified
  FROM object_keys WHERE regexp_full_match(object_key, 'raw/catalogue/(tracks|albums|artists)/[^/]+\.json')
)"""

LANDED_KEYS_SQL = "WITH " + LANDED_KEYS_CTE + r"""
SELECT kind, id, last_modified FROM landed_k"""

FILE_MANIFEST_SQL = r"""
SELECT regexp_extract(object_key, '^(.*/)', 1) AS prefix, string_split(object_key, '/')[-1] AS name,
       CAST(size AS BIGINT) AS size, last_modified
FROM object_keys WHERE NOT suffix(object_key, '/')"""
