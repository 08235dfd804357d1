"""Raw tables as landed: one Parquet dataset per name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "chart_lines",
    "catalogue_docs",
    "api_responses",
    "info_docs",
    "review_docs",
    "fan_pages",
    "object_keys",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table, keeping timestamps zone-free (TIMESTAMP_NTZ)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    fixes = {f.name: F.col(f.name).cast("timestamp_ntz") for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    return df.withColumns(fixes) if fixes else df
