"""Row comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

RAW_TABLES = ("chart_lines", "catalogue_docs", "api_responses", "info_docs", "review_docs", "fan_pages", "object_keys")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, json_cols=False):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalise(rows, json_positions=()):
    return Counter(tuple(_norm(x, i in json_positions) for i, x in enumerate(r)) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, json_columns=()):
    """(missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    cols = spark_df.columns
    positions = {cols.index(c) for c in json_columns}
    got = normalise(spark_df.collect(), positions)
    ref_cols, ref_rows = duckdb_rows(tables_dir, sql)
    assert list(ref_cols) == cols, f"columns differ: {ref_cols} vs {cols}"
    want = normalise(ref_rows, positions)
    return want - got, got - want
