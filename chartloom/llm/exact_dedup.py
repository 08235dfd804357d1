"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New documents go in by
steps of falling doc_id: each step is reduced to one row per distinct digest,
anti-joined with the index bucket by bucket (the index itself is never shuffled) and
the digests not seen before are appended.  So a large first load sorts only a part of
its digests at a time, and the largest doc_id still keeps a text.  Texts are equal
when they are identical; a null text counts as empty.

Defined cases: of equal texts in a batch the row with the largest doc_id stays,
unless an earlier batch already holds the text; then that earlier row stays.
Rows that repeat both doc_id and text are one document.  A null doc_id is
smaller than any other.  An empty batch gives an empty result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, free_name, run_folder, stored

EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT DISTINCT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents
), groups AS (
  SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM texts JOIN groups USING (text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """Digests of every text kept so far, with the doc_id that keeps it.

    `path` is a folder on shared storage; reopen it with the same number of
    buckets.  Size the buckets so that one fits a task at the index's expected
    size."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.table = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Append the digests (digest, keep_id) that the index lacks."""
        fresh = groups.select("digest", "keep_id").join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.write.insertInto(self.table)


def _steps(texts: DataFrame, steps: int) -> list[Column]:
    """Conditions that cut the texts into parts of some equal size, by falling doc_id."""
    shares = [k / steps for k in range(steps - 1, 0, -1)]
    cuts = texts.agg(F.percentile_approx("doc_id", shares).alias("cuts")).first()["cuts"] if shares else None
    doc_id, above, parts = F.col("doc_id"), F.lit(True), []
    for cut in sorted(set(cuts or []), reverse=True):
        parts.append(above & (doc_id > cut))
        above = doc_id <= cut
    return [*parts, above | doc_id.isNull()]


def deduplicate(docs: DataFrame, index: DigestIndex, work: str, steps: int = 3) -> DataFrame:
    """One row per document of the batch (doc_id, text): doc_id, keep_id,
    group_size (equal texts in the batch), kept, digest, n_rows (rows that
    repeat this document).  New digests are in the index afterwards; running
    the same batch again gives the same result."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
    texts = stored(texts.groupBy("doc_id", "digest").agg(F.count("*").alias("n_rows")), f"{work}/texts")
    for part in _steps(texts, steps):
        index.append_new(texts.where(part).groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        index.spark.catalog.refreshTable(index.table)
    groups = texts.groupBy("digest").agg(F.count("*").alias("group_size"))
    kept = stored(groups.join(index.rows(), "digest"), f"{work}/groups")
    return texts.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "n_rows"
    )


def _new_index(spark: SparkSession, work: str) -> DigestIndex:
    return DigestIndex(spark, f"{work}/index", int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that keeps its text."""
    work = run_folder(spark, "exact-dedup")
    found = deduplicate(documents(spark, tables_dir), _new_index(spark, work), work)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    spark = docs.sparkSession
    work = run_folder(spark, "exact-dedup")
    decisions = stored(deduplicate(docs, _new_index(spark, work), work).where("kept"), f"{work}/kept")
    digest = free_name(docs, "digest")
    keyed = docs.withColumn(digest, text_digest(F.col("text")))
    kept = decisions.select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    same = keyed["doc_id"].cast("long").eqNullSafe(kept["_kept_id"]) & (keyed[digest] == kept["_kept_digest"])
    left = keyed.join(kept.hint("shuffle_hash"), same, "left_semi")
    if not decisions.where("n_rows > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", digest])
    return left.drop(digest)
