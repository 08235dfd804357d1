"""Session settings and the shared work folder.

Jobs never read the clock or global state: paths, dates and parameters are
arguments.  Files a job writes (staged CSVs, warehouse tables, stream
checkpoints) go under a work folder on shared storage, taken from the session:
`chartloom.work.dir` when set, otherwise a `chartloom` folder inside the
cluster's checkpoint directory (`spark.checkpoint.dir`)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs are planned for; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chartloom", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for (adaptive execution, skew joins, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory the session was given, if any."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured
    current = sc._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write under."""
    explicit = spark.conf.get("chartloom.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ck = checkpoint_dir(spark)
    if not ck:
        raise RuntimeError(
            "No work folder: set chartloom.work.dir or spark.checkpoint.dir to a folder on shared storage"
        )
    return ck.rstrip("/") + "/chartloom"


def dataset_dir(spark: SparkSession, tables_dir: str) -> str:
    """Work folder of one set of raw tables, so two inputs never share outputs."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir if "://" in tables_dir else os.path.abspath(tables_dir))
    path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    token = hashlib.sha1(path.toString().encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{token}"
