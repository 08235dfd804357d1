"""Reconciling what has landed with what the raw bucket holds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.plans.layout import Layout
from chartloom.plans.sinks import RunTable
from chartloom.sources.charts import latest_chart_lines
from chartloom.sources.objects import object_keys
from chartloom.sources.tables import read_table

log = logging.getLogger("chartloom")

DOCUMENT_TABLES = ("catalogue_docs", "info_docs", "review_docs")


def upload_differences_of(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed keys that aren't stored ('missing') and stored documents and chart files
    that nothing landed explains ('orphan'), each once."""
    landed, stored = landed.select("object_key").distinct(), stored.select("object_key").distinct()
    missing = landed.join(stored, "object_key", "left_anti").withColumn("status", F.lit("missing"))
    files = stored.where(F.col("object_key").endswith(".json") | F.col("object_key").endswith(".csv"))
    return missing.unionByName(files.join(landed, "object_key", "left_anti").withColumn("status", F.lit("orphan")))


def repair_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find failed uploads and repeat them: the latest version of each missing document
    and chart file goes to the raw layer unchanged.  Orphans stay where they are.  Logs
    how many uploads were repaired and how many failed again."""
    layout = Layout.of(spark, tables_dir)
    docs = [read_table(spark, tables_dir, t).select("object_key", "run_date", "payload") for t in DOCUMENT_TABLES]
    docs = docs[0].unionByName(docs[1]).unionByName(docs[2])
    lines = read_table(spark, tables_dir, "chart_lines").withColumn("object_key", F.concat(F.lit("raw/"), F.col("file_path")))
    found = upload_differences_of(docs.select("object_key").union(lines.select("object_key")), object_keys(spark, tables_dir)).checkpoint(eager=True)
    missing = found.where("status = 'missing'").select("object_key")

    wanted = docs.where("payload IS NOT NULL").join(missing, "object_key", "left_semi")
    latest = wanted.groupBy("object_key").agg(F.max("run_date").alias("run_date"))
    latest = wanted.join(latest, ["object_key", "run_date"], "left_semi").dropDuplicates(["object_key"])
    documents, charts = RunTable(spark, layout.raw("repaired_documents")), RunTable(spark, layout.raw("repaired_charts"))
    repaired = documents.append(latest) or 0
    charts.append(latest_chart_lines(lines.join(missing, "object_key", "left_semi")))
    repaired += charts.read(["object_key"]).select("object_key").distinct().join(missing, "object_key", "left_semi").count()
    log.info("uploads: %d repaired, %d failed", repaired, missing.count() - repaired)
    return found


# Reference SQL (DuckDB, raw tables as views under their names).
REPAIR_UPLOADS_SQL = r"""
WITH landed AS (
  SELECT object_key FROM catalogue_docs UNION SELECT object_key FROM info_docs UNION SELECT object_key FROM review_docs
  UNION SELECT 'raw/' || file_path FROM chart_lines
)
SELECT object_key, 'missing' AS status FROM landed WHERE object_key NOT IN (SELECT object_key FROM object_keys)
UNION ALL
SELECT DISTINCT object_key, 'orphan' FROM object_keys
WHERE regexp_matches(object_key, '\.(json|csv)$') AND object_key NOT IN (SELECT object_key FROM landed)"""
