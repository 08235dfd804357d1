"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chartloom.session import work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of raw tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of the frame has, ignoring case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder on shared storage for one run's files."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write the frame once on shared storage and go on from the files, so a
    lost executor costs no recomputation of what came before."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
