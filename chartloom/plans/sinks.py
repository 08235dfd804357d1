"""Writers: dated CSV staging with per-partition replacement, raw landing, tables
appended run by run, and versioned tables that switch only once fully written."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartloom.sources.staged import CSV_WRITE_OPTIONS

log = logging.getLogger("chartloom")

COMPLETE = "-complete"  # ends the names of versions that cover every partition


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def observed_rows(obs: Observation):
    """Row count an Observation collected, or None when the plan produced
    no metrics (Spark folds an empty input away before it is observed)."""
    try:
        return obs.get.get("rows")
    except Exception:
        return None


def write_counted(df: DataFrame, name: str, write) -> int | None:
    """Run `write(observed_df)` and return (and log) the rows written."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    rows = observed_rows(obs)
    log.info("%s: %s rows written", name, rows)
    return rows


class PartitionVersions:
    """A partitioned dataset whose partitions are replaced by writing newer
    versions.  Each write goes to its own version folder
    (`root/v=<n>/<column>=<value>/`); readers see, for every partition
    value, the files of the newest committed version holding that value.  A
    rerun of a date therefore replaces exactly that date, and nothing is
    deleted; old versions are left for retention jobs.  A complete write covers
    every partition, so those without rows any more are empty from then on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, partition_col: str, fmt: str = "parquet", options: dict | None = None, complete: bool = False) -> int:
        path = f"{self.root}/v={time.time_ns():020d}{COMPLETE if complete else ''}"

        def write(d):
            # One task for each partition value, or several of a full size for a large one.
            d.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).options(**(options or {})).format(fmt).save(path)

        return write_counted(df, path, write)

    def current_paths(self) -> list[str]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        newest = {}
        for version in sorted(
            (st.getPath() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("v=")),
            key=lambda x: x.getName(),
        ):
            if not fs.exists(version.suffix("/_SUCCESS")):
                continue
            if version.getName().endswith(COMPLETE):
                newest.clear()
            for part in fs.listStatus(version):
                name = part.getPath().getName()
                if part.isDirectory() and "=" in name:
                    newest[name] = part.getPath().toString()
        return [newest[k] for k in sorted(newest)]

    def read(self, fmt: str = "parquet", schema: str | None = None, options: dict | None = None, values=None) -> DataFrame | None:
        """Newest version of every partition, or of the partitions whose
        value is in `values` only."""
        paths = self.current_paths()
        if values is not None:
            wanted = {str(v) for v in values}
            paths = [p for p in paths if p.rsplit("/", 1)[-1].split("=", 1)[1] in wanted]
        if not paths:
            return None
        reader = self.spark.read.format(fmt).options(**(options or {})).option("basePath", self.root)
        if schema:
            reader = reader.schema(schema)
        return reader.load(paths).drop("v")


def write_dated_csv(df: DataFrame, path: str, partition_col: str = "run_date", complete: bool = False) -> int:
    """Staged CSV with a header per partition value; a rerun replaces only
    the partitions present in `df`, or all of them if the write is complete."""
    return PartitionVersions(df.sparkSession, path).write(df, partition_col, "csv", CSV_WRITE_OPTIONS, complete)


def write_dated_parquet(df: DataFrame, path: str, partition_col: str = "run_date") -> int:
    """Parquet partitions, a rerun replacing only the partitions present in `df`."""
    return PartitionVersions(df.sparkSession, path).write(df, partition_col, "parquet")


class VersionedTable:
    """A table rebuilt as a whole.  Each rebuild writes a new version folder;
    the version becomes current only when its job commits (the `_SUCCESS`
    marker), so readers never see a half-written table and the previous
    version stays readable until then.  Old versions are left for retention
    jobs to remove."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
        return sorted(names)

    def current(self) -> str | None:
        v = self.versions()
        return f"{self.root}/{v[-1]}" if v else None

    def write(self, df: DataFrame, partition_by=()) -> int:
        path = f"{self.root}/v={time.time_ns():020d}"

        def write(d):
            w = (d.hint("rebalance", *partition_by) if partition_by else d).write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)

        return write_counted(df, path, write)

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(cur)


class RunTable:
    """Rows appended run by run: a run writes only its own rows.  Of each key, the
    rows of the latest run that has it are current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, df: DataFrame) -> int:
        path = f"{self.root}/run={time.time_ns()}"
        return write_counted(df, path, lambda d: d.write.mode("errorifexists").parquet(path))

    def present(self) -> bool:
        return exists(self.spark, self.root)

    def history(self) -> DataFrame:
        """Every run's rows, with `run`."""
        return self.spark.read.parquet(self.root)

    def read(self, keys: list[str]) -> DataFrame:
        """The current rows."""
        rows = self.history()
        latest = rows.groupBy(*keys).agg(F.max("run").alias("run"))
        return rows.join(latest, [*keys, "run"], "left_semi").drop("run")
