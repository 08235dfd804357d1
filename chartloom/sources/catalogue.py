"""Catalogue documents: one JSON document per track, album or artist, landed
under `raw/catalogue/<kind>s/<requested id>.json` and a run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import key_from_object_key
from chartloom.sources.tables import read_table

# Fields read from a document; typed fields of the wrong JSON type read as null.
DOCUMENT_SCHEMA = (
    "id string, name string, type string, duration_ms bigint, "
    "album struct<id:string>, artists array<struct<id:string, name:string, type:string>>, "
    "total_tracks int, album_type string, release_date string, release_date_precision string"
)


def distinct_docs(docs: DataFrame) -> DataFrame:
    """Documents once: rows equal in (object_key, run_date) are copies."""
    return docs.dropDuplicates(["object_key", "run_date"])


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse landed documents with the declared schema, keeping the requested
    id from the object key.  Fields a kind lacks are null."""
    d = F.from_json("payload", DOCUMENT_SCHEMA)
    kind = F.col("kind")

    def only(k, c):
        return F.when(kind == k, c)

    return docs.select(
        "object_key",
        "kind",
        "run_date",
        key_from_object_key("object_key").alias("requested_id"),
        d.alias("doc"),
    ).select(
        "object_key",
        "kind",
        "run_date",
        "requested_id",
        F.col("doc.id").alias("id"),
        F.col("doc.name").alias("name"),
        only("track", F.col("doc.duration_ms")).alias("duration_ms"),
        only("track", F.col("doc.album.id")).alias("album_id"),
        only("track", F.col("doc.artists.id")).alias("artist_ids"),
        only("album", F.col("doc.total_tracks")).alias("total_tracks"),
        only("album", F.col("doc.album_type")).alias("album_type"),
        only("album", F.col("doc.release_date")).alias("release_date"),
        only("album", F.col("doc.release_date_precision")).alias("release_date_precision"),
        only("artist", F.col("doc.type")).alias("type"),
    )


def catalogue_docs(spark: SparkSession, tables_dir: str, kinds=None) -> DataFrame:
    """Distinct landed documents, optionally of some kinds only.  Copies
    share their kind, so the kind filter runs first and reaches the scan."""
    docs = read_table(spark, tables_dir, "catalogue_docs")
    if kinds is not None:
        docs = docs.where(F.col("kind").isin(list(kinds)))
    return distinct_docs(docs)


def scan_entity_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every distinct landed catalogue document."""
    return parse_documents(catalogue_docs(spark, tables_dir))


def read_document_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a folder of indented JSON documents, one per file, into the same
    shape as the catalogue_docs table (the payload keeps its text)."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(raw/catalogue/.*)\z", 1).alias("object_key"),
        F.lit(kind).alias("kind"),
        F.lit(None).cast("date").alias("run_date"),
        F.col("value").alias("payload"),
    )
