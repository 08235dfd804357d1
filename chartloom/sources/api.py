"""Recorded batch responses of the catalogue API.

A response answers up to 20 ids joined by ',' with `{"<kind>": [item, ...]}`,
one item per requested id in request order.  An item is a document, null, or
`{"error": {"status", "message"}}`; a failed request has a null body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.sources.tables import read_table

BODY_SCHEMA = "tracks array<string>, albums array<string>, artists array<string>"
ITEM_SCHEMA = (
    "id string, name string, error struct<status:int, message:string>, "
    "album struct<id:string>, artists array<struct<id:string>>"
)
# Response kind (plural) to the entity kind it returns.
ENTITY_OF_KIND = {"tracks": "track", "albums": "album", "artists": "artist"}


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded batch responses of the catalogue API."""
    return read_table(spark, tables_dir, "api_responses")


def unpack_items(responses: DataFrame) -> DataFrame:
    """One row per item of each answered response, paired with the requested
    id at the same position.  `item` keeps the item's JSON text."""
    body = F.from_json("body", BODY_SCHEMA)
    kind = F.col("kind")
    items = (
        F.when(kind == "tracks", body.getField("tracks"))
        .when(kind == "albums", body.getField("albums"))
        .when(kind == "artists", body.getField("artists"))
    )
    exploded = responses.where(F.col("body").isNotNull()).select(
        "response_id", "kind", "requested_at", F.split("requested_ids", ",").alias("ids"), F.posexplode(items).alias("p", "item")
    )
    return with_status(
        exploded.select(
            "response_id",
            "kind",
            "requested_at",
            (F.col("p") + 1).cast("int").alias("pos"),
            F.try_element_at("ids", F.col("p") + 1).alias("requested_id"),
            "item",
        )
    )


def with_status(items: DataFrame) -> DataFrame:
    """Items with their parsed document (doc) and status: ok, error or null."""
    status = (
        F.when(F.col("item").isNull(), F.lit("null"))
        .when(F.col("doc.error").isNotNull(), F.lit("error"))
        .when(F.col("doc.id").isNotNull(), F.lit("ok"))
    )
    return items.withColumn("doc", F.from_json("item", ITEM_SCHEMA)).withColumn("status", status)


def unpack_batch_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each answered response, paired with its requested id by position."""
    u = unpack_items(api_responses(spark, tables_dir))
    ok = F.col("status") == "ok"
    return u.select(
        F.col("response_id").cast("bigint"),
        "kind",
        "pos",
        "requested_id",
        "status",
        F.when(ok, F.col("doc.id")).alias("returned_id"),
        F.when(F.col("status") == "error", F.col("doc.error.status")).cast("int").alias("error_status"),
    )


def latest_answers(items: DataFrame) -> DataFrame:
    """Per (kind, requested_id), the item of the latest answered response
    holding it, ordered by (requested_at, response_id).  Each id has a
    handful of answers, so the per-key aggregate stays small."""
    order = F.struct("requested_at", "response_id")
    payload = F.struct("response_id", "requested_at", "pos", "item", "doc", "status")
    return items.groupBy("kind", "requested_id").agg(F.max_by(payload, order).alias("a")).select(
        "kind", "requested_id", "a.*"
    )


# Reference SQL (DuckDB, raw tables as views under their names).
API_ITEMS_CTE = r"""
api_items AS (
  SELECT response_id, kind, requested_at, pos, item,
    string_split(requested_ids, ',')[pos] AS requested_id,
    CASE WHEN json_type(item) = 'NULL' THEN 'null'
         WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.error') = 'OBJECT' THEN 'error'
         WHEN json_type(item) = 'OBJECT' AND json_extract_string(item, '$.id') IS NOT NULL THEN 'ok' END AS status
  FROM (
    SELECT response_id, kind, requested_at, requested_ids, unnest(lst) AS item, generate_subscripts(lst, 1) AS pos
    FROM (
      SELECT *, CASE kind WHEN 'tracks' THEN json_extract(body, '$.tracks[*]')
                          WHEN 'albums' THEN json_extract(body, '$.albums[*]')
                          WHEN 'artists' THEN json_extract(body, '$.artists[*]') END AS lst
      FROM api_responses WHERE body IS NOT NULL
    )
  )
),
api_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, requested_id ORDER BY requested_at DESC, response_id DESC) AS rn FROM api_items
  ) WHERE rn = 1
)"""

UNPACK_BATCH_RESPONSE_SQL = "WITH " + API_ITEMS_CTE + r"""
SELECT CAST(response_id AS BIGINT) AS response_id, kind, CAST(pos AS INTEGER) AS pos, requested_id, status,
  CASE WHEN status = 'ok' THEN json_extract_string(item, '$.id') END AS returned_id,
  CASE WHEN status = 'error' THEN TRY_CAST(json_extract_string(item, '$.error.status') AS INTEGER) END AS error_status
FROM api_items"""
