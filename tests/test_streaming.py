"""Streaming jobs: late arrivals and restarts give the batch result."""

import glob
import os

import pandas as pd

from chartloom.operators.analytics import streams_by_region
from chartloom.plans.jobs import chart_daily_ingest
from chartloom.streaming.charts import incremental_chart_ingest, streaming_streams_by_region


def _split_table(src_tables, dst, name, key):
    """Copy a raw table as a folder of two files, the later rows (by `key`)
    landing in the second file only when `second` is written."""
    df = pd.read_parquet(os.path.join(src_tables, f"{name}.parquet")).sort_values(key, kind="stable")
    half = len(df) // 2
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder)
    df.iloc[:half].to_parquet(os.path.join(folder, "part-0.parquet"), index=False)
    return folder, df.iloc[half:]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_ingest_resumes_and_equals_batch(spark, sf01, scratch):
    folder, rest = _split_table(sf01, scratch, "chart_lines", "fetched_at")
    first = incremental_chart_ingest(spark, scratch).count()
    rest.to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    final = rows(incremental_chart_ingest(spark, scratch))
    again = rows(incremental_chart_ingest(spark, scratch))
    assert first > 0 and final == again
    assert final == rows(chart_daily_ingest(spark, sf01))


def test_streaming_region_totals_equal_batch(spark, sf01, scratch):
    folder, rest = _split_table(sf01, scratch, "chart_lines", "fetched_at")
    streaming_streams_by_region(spark, scratch)
    rest.to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    final = rows(streaming_streams_by_region(spark, scratch))
    assert final == rows(streams_by_region(spark, sf01))
    assert rows(streaming_streams_by_region(spark, scratch)) == final
