"""Catalogue fetch planning and resolution.

Ids charted but never landed are numbered, split into contiguous shards and
cut into request batches of at most 20 ids.  Batches are resolved either by
a caller-supplied fetcher running inside Arrow-batched tasks, or offline by
the recorded batch responses, whose items pair with requested ids by
position.  Error and null items go to a retry table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import id_from_uri
from chartloom.operators.loading import number_rows
from chartloom.operators.charts import LATEST_CHART_LINES_CTE
from chartloom.sources.answers import AnswerFiles
from chartloom.sources.api import API_ITEMS_CTE, ENTITY_OF_KIND, api_responses, latest_answers, unpack_items
from chartloom.sources.charts import latest_chart_lines, with_path_parts
from chartloom.sources.objects import LANDED_KEYS_CTE, landed_keys_of, object_keys
from chartloom.sources.tables import read_table

BATCH_SIZE = 20
PLURAL = {v: k for k, v in ENTITY_OF_KIND.items()}


def wanted_track_ids(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct track ids of all chart lines minus landed track ids."""
    charted = lines.select(id_from_uri("uri").alias("track_id")).distinct()
    have = landed.where(F.col("kind") == "track").select(F.col("id").alias("track_id"))
    return charted.join(have, "track_id", "left_anti")


def new_track_ids_of(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per chart date, distinct charted ids not landed before the start of
    that date.  Comparing with the landing time keeps a rerun of a date
    stable after its documents land."""
    rows = with_path_parts(latest_chart_lines(lines)).select("chart_date", id_from_uri("uri").alias("track_id"))
    charted = rows.where(F.col("track_id") != "").distinct()
    tracks = landed.where(F.col("kind") == "track").select(F.col("id").alias("landed_id"), "last_modified")
    cond = (charted.track_id == tracks.landed_id) & (tracks.last_modified < charted.chart_date.cast("timestamp_ntz"))
    return charted.join(tracks, cond, "left_anti").select("chart_date", "track_id")


def shard_rows_of(wanted: DataFrame, k: int = 3) -> DataFrame:
    """Number the ids 1..n in code-point order and cut them into k contiguous
    shards of ceil(n / k); trailing shards may be short or empty."""
    numbered = number_rows(wanted.select("track_id"), ["track_id"], "row_no")
    n = numbered.count()
    size = max(1, -(-n // k))
    return numbered.select(
        "track_id", F.col("row_no").cast("bigint"), ((F.col("row_no") - 1) / F.lit(size)).cast("int").alias("shard")
    ), size


def batch_ids_of(shards: DataFrame, size: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of at most `batch_size` ids within each shard,
    ids joined by ',' in row order; groups hold at most `batch_size` rows."""
    pos = F.col("row_no") - 1 - F.col("shard") * F.lit(size)
    with_batch = shards.withColumn("batch", (pos / F.lit(batch_size)).cast("int"))
    grouped = with_batch.groupBy("shard", "batch").agg(F.sort_array(F.collect_list(F.struct("row_no", "track_id"))).alias("b"))
    return grouped.select(
        F.col("shard").cast("int"),
        F.col("batch").cast("int"),
        F.array_join(F.transform("b", lambda x: x["track_id"]), ",").alias("ids"),
        F.size("b").cast("int").alias("n_ids"),
    )


def route_error_items_of(responses: DataFrame) -> DataFrame:
    """Ids whose latest answer was an error or a null item, with the error
    status and the number of requests (answered or not) that named them."""
    answers = latest_answers(unpack_items(responses))
    failed = answers.where(F.col("status").isin("null", "error")).select(
        "kind",
        "requested_id",
        F.col("status").alias("reason"),
        F.when(F.col("status") == "error", F.col("doc.error.status")).cast("int").alias("error_status"),
    )
    return failed.join(request_counts(responses), ["kind", "requested_id"], "left")


def request_counts(responses: DataFrame) -> DataFrame:
    """Number of requests, answered or not, that named each id."""
    named = responses.select("kind", F.explode(F.split("requested_ids", ",")).alias("requested_id"))
    return named.groupBy("kind", "requested_id").agg(F.count(F.lit(1)).cast("bigint").alias("attempts"))


def request_batches(wanted: DataFrame, k: int = 3, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Requests for wanted ids (kind, requested_id) of every kind: kind, shard, batch,
    ids and n_ids, at most `batch_size` ids each."""
    parts = []
    for entity, kind in PLURAL.items():
        ids = wanted.where(F.col("kind") == entity).select(F.col("requested_id").alias("track_id"))
        shards, size = shard_rows_of(ids, k)
        parts.append(batch_ids_of(shards, size, batch_size).select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _track_refs(items: DataFrame) -> DataFrame:
    ok = items.where((F.col("kind") == "tracks") & (F.col("status") == "ok"))
    albums = ok.select(F.lit("album").alias("kind"), F.col("doc.album.id").alias("id"))
    artists = ok.select(F.lit("artist").alias("kind"), F.explode("doc.artists.id").alias("id"))
    return albums.unionByName(artists).where(F.col("id").isNotNull() & (F.col("id") != ""))


def merge_new_ids_of(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Album and artist ids referenced by fetched tracks, minus landed ids."""
    refs = _track_refs(unpack_items(responses)).distinct()
    return refs.join(landed.select("kind", "id"), ["kind", "id"], "left_anti")


def _resolve(wanted: DataFrame, answers: DataFrame, entity: str) -> DataFrame:
    mine = answers.where(F.col("kind") == PLURAL[entity]).drop("kind")
    joined = wanted.join(mine, "requested_id", "left")
    ok = F.col("status") == "ok"
    return joined.select(
        F.lit(entity).alias("kind"),
        "requested_id",
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"),
        F.when(ok, F.col("doc.id")).alias("returned_id"),
        F.when(ok, F.col("doc.name")).alias("name"),
        F.when(ok, F.col("item")).alias("payload"),
        F.when(ok, F.to_date("requested_at")).alias("run_date"),
        F.when(F.col("status") == "error", F.col("doc.error.status")).cast("int").alias("error_status"),
        F.when(ok, F.col("doc.album.id")).alias("_album"),
        F.when(ok, F.col("doc.artists.id")).alias("_artists"),
    )


def referenced_by(tracks: DataFrame, landed: DataFrame) -> DataFrame:
    """Albums and artists (kind, requested_id) that resolved tracks name, minus landed ones."""
    ok = tracks.where(F.col("status") == "ok")
    refs = ok.select(F.lit("album").alias("kind"), F.col("_album").alias("id")).unionByName(
        ok.select(F.lit("artist").alias("kind"), F.explode("_artists").alias("id"))
    )
    refs = refs.where(F.col("id").isNotNull()).distinct().join(landed.select("kind", "id"), ["kind", "id"], "left_anti")
    return refs.withColumnRenamed("id", "requested_id")


def resolve_wanted(wanted: DataFrame, landed: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Resolution of the wanted tracks (track_id), then of the albums and artists they
    reference.  `ask` gives the answers to wanted ids (kind, requested_id).  Carries
    the payload and run date of ok items for landing."""
    ids = wanted.select(F.lit("track").alias("kind"), F.col("track_id").alias("requested_id"))
    tracks = _resolve(ids.drop("kind"), ask(ids), "track")
    refs = referenced_by(tracks, landed)
    answers, out = ask(refs), tracks
    for entity in ("album", "artist"):
        out = out.unionByName(_resolve(refs.where(F.col("kind") == entity).drop("kind"), answers, entity))
    return out.drop("_album", "_artists")


def land_raw_of(responses: DataFrame) -> DataFrame:
    """Raw documents to land: per (kind, requested id) the latest answered
    response, kept when its item is a document; keyed by the requested id."""
    answers = latest_answers(unpack_items(responses)).where(F.col("status") == "ok")
    key = F.concat(F.lit("raw/catalogue/"), F.col("kind"), F.lit("/"), F.col("requested_id"), F.lit(".json"))
    return answers.select(key.alias("object_key"), F.to_date("requested_at").alias("run_date"), F.col("item").alias("payload"))


def enrich_batches(
    batches: DataFrame, fetch: Callable[[str, list[str]], list], partitions: int | None = None, max_attempts: int = 3, answers: str | None = None
) -> DataFrame:
    """Resolve request batches with a caller-supplied `fetch(kind, ids)` that
    returns one JSON item text (or None) per id, in order.  Runs inside
    Arrow-batched tasks; an answer of another length counts as failed, and a
    batch that keeps failing after `max_attempts` yields null items, which the
    retry routing picks up.  With a folder `answers` on shared storage, each
    answer is kept there as soon as it comes, and a repeated task or run reads it
    instead of asking again; without one, `fetch` must bear repeated requests."""
    import pandas as pd

    kept = AnswerFiles(answers) if answers else None

    def answer(kind, ids):
        items = kept.get(kind, ids) if kept else None
        for _ in range(max_attempts if items is None else 0):
            try:
                items = fetch(kind, ids)
                if len(items) != len(ids):
                    raise ValueError(f"{len(items)} items for {len(ids)} ids")
            except Exception:
                items = None
                continue
            if kept:
                kept.put(kind, ids, items)
            break
        return [None] * len(ids) if items is None else items

    def run(frames):
        for pdf in frames:
            out = []
            for kind, ids in zip(pdf["kind"], pdf["ids"]):
                id_list = ids.split(",") if ids else []
                out.extend((kind, i, rid, item) for i, (rid, item) in enumerate(zip(id_list, answer(kind, id_list)), start=1))
            yield pd.DataFrame(out, columns=["kind", "pos", "requested_id", "item"])

    src = batches.repartition(partitions) if partitions else batches
    return src.select("kind", "ids").mapInPandas(run, "kind string, pos int, requested_id string, item string")


def new_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart date, charted ids not landed before that date."""
    return new_track_ids_of(read_table(spark, tables_dir, "chart_lines"), landed_keys_of(object_keys(spark, tables_dir)))


def shard_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Ids to fetch, numbered and cut into k contiguous shards."""
    lines = read_table(spark, tables_dir, "chart_lines")
    shards, _ = shard_rows_of(wanted_track_ids(lines, landed_keys_of(object_keys(spark, tables_dir))), k)
    return shards


def batch_ids(spark: SparkSession, tables_dir: str, k: int = 3, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Request batches of at most 20 ids per shard."""
    lines = read_table(spark, tables_dir, "chart_lines")
    shards, size = shard_rows_of(wanted_track_ids(lines, landed_keys_of(object_keys(spark, tables_dir))), k)
    return batch_ids_of(shards, size, batch_size)


def route_error_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose latest answer was an error or null, for a bounded retry."""
    return route_error_items_of(api_responses(spark, tables_dir))


def merge_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums and artists referenced by fetched tracks and not yet landed."""
    return merge_new_ids_of(api_responses(spark, tables_dir), landed_keys_of(object_keys(spark, tables_dir)))


def land_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of newly fetched ids keyed by requested id and run date."""
    return land_raw_of(api_responses(spark, tables_dir))


# Reference SQL (DuckDB, raw tables as views under their names).
WANTED_TRACKS_CTE = LANDED_KEYS_CTE + r""",
wanted AS (
  SELECT DISTINCT string_split(uri, ':')[-1] AS track_id FROM chart_lines
  WHERE string_split(uri, ':')[-1] NOT IN (SELECT id FROM landed_k WHERE kind = 'track')
),
numbered AS (SELECT track_id, row_number() OVER (ORDER BY track_id) AS row_no, count(*) OVER () AS n FROM wanted),
sharded AS (
  SELECT track_id, row_no, CAST((row_no - 1) // greatest(1, CAST(ceil(n / 3) AS BIGINT)) AS INTEGER) AS shard,
         greatest(1, CAST(ceil(n / 3) AS BIGINT)) AS size
  FROM numbered
)"""

NEW_IDS_CTE = r"""
new_ids AS (
  SELECT DISTINCT c.chart_date, c.track_id FROM (
    SELECT TRY_CAST(string_split(file_path, '/')[2] AS DATE) AS chart_date, string_split(uri, ':')[-1] AS track_id
    FROM latest_lines
  ) c
  WHERE c.track_id <> '' AND NOT EXISTS (
    SELECT 1 FROM landed_k k WHERE k.kind = 'track' AND k.id = c.track_id AND k.last_modified < CAST(c.chart_date AS TIMESTAMP)
  )
)"""

NEW_TRACK_IDS_CTE = LATEST_CHART_LINES_CTE + ", " + LANDED_KEYS_CTE + ", " + NEW_IDS_CTE

NEW_TRACK_IDS_SQL = "WITH " + NEW_TRACK_IDS_CTE + r"""
SELECT chart_date, track_id FROM new_ids"""

SHARD_ROWS_SQL = "WITH " + WANTED_TRACKS_CTE + r"""
SELECT track_id, CAST(row_no AS BIGINT) AS row_no, shard FROM sharded"""

BATCH_IDS_SQL = "WITH " + WANTED_TRACKS_CTE + r"""
SELECT shard, CAST((row_no - 1 - shard * size) // 20 AS INTEGER) AS batch,
       string_agg(track_id, ',' ORDER BY row_no) AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM sharded GROUP BY shard, batch"""

ROUTE_ERROR_ITEMS_SQL = "WITH " + API_ITEMS_CTE + r""",
attempts AS (
  SELECT kind, requested_id, CAST(count(*) AS BIGINT) AS attempts
  FROM (SELECT kind, unnest(string_split(requested_ids, ',')) AS requested_id FROM api_responses) GROUP BY ALL
)
SELECT l.kind, l.requested_id, l.status AS reason,
       CASE WHEN l.status = 'error' THEN TRY_CAST(json_extract_string(l.item, '$.error.status') AS INTEGER) END AS error_status,
       a.attempts
FROM api_latest l LEFT JOIN attempts a USING (kind, requested_id)
WHERE l.status IN ('null', 'error')"""

MERGE_NEW_IDS_SQL = "WITH " + API_ITEMS_CTE + ", " + LANDED_KEYS_CTE + r""",
refs AS (
  SELECT 'album' AS kind, json_extract_string(item, '$.album.id') AS id FROM api_items WHERE kind = 'tracks' AND status = 'ok'
  UNION ALL
  SELECT 'artist', unnest(json_extract_string(item, '$.artists[*].id')) FROM api_items WHERE kind = 'tracks' AND status = 'ok'
)
SELECT DISTINCT kind, id FROM refs
WHERE nullif(id, '') IS NOT NULL AND (kind, id) NOT IN (SELECT (kind, id) FROM landed_k)"""

LAND_RAW_SQL = "WITH " + API_ITEMS_CTE + r"""
SELECT 'raw/catalogue/' || kind || '/' || requested_id || '.json' AS object_key, CAST(requested_at AS DATE) AS run_date,
       CAST(item AS VARCHAR) AS payload
FROM api_latest WHERE status = 'ok'"""

CATALOGUE_FETCH_SQL = "WITH " + API_ITEMS_CTE + ", " + WANTED_TRACKS_CTE + r""",
track_res AS (
  SELECT 'track' AS kind, w.track_id AS requested_id, coalesce(l.status, 'missing') AS status, l.item
  FROM wanted w LEFT JOIN (SELECT * FROM api_latest WHERE kind = 'tracks') l ON l.requested_id = w.track_id
),
refs AS (
  SELECT DISTINCT kind, id FROM (
    SELECT 'album' AS kind, json_extract_string(item, '$.album.id') AS id FROM track_res WHERE status = 'ok'
    UNION ALL SELECT 'artist', unnest(json_extract_string(item, '$.artists[*].id')) FROM track_res WHERE status = 'ok'
  ) WHERE id IS NOT NULL AND (kind, id) NOT IN (SELECT (kind, id) FROM landed_k)
),
ref_res AS (
  SELECT r.kind, r.id AS requested_id, coalesce(l.status, 'missing') AS status, l.item
  FROM refs r LEFT JOIN api_latest l ON l.requested_id = r.id AND l.kind = r.kind || 's'
)
SELECT kind, requested_id, status,
  CASE WHEN status = 'ok' THEN json_extract_string(item, '$.id') END AS returned_id,
  CASE WHEN status = 'ok' THEN json_extract_string(item, '$.name') END AS name
FROM (SELECT * FROM track_res UNION ALL SELECT * FROM ref_res)"""
