"""Physical plans: filters reach the scans, Python runs only in page jobs,
and fact aggregations never funnel through a single partition."""

import pytest

from chartloom.operators import analytics, fansite, history, quality
from chartloom.sources.tables import read_table


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        analytics.streams_by_region,
        analytics.daily_streams_by_region,
        analytics.top_tracks_by_region,
        analytics.genre_share_by_region,
        analytics.top_artists,
        history.chart_entries,
        history.rank_trajectory,
        history.tag_trends,
        history.artist_region_reach,
        quality.catalogue_gaps,
        analytics.label_share,
        fansite.flatten_reviews,
    ],
)
def test_no_python_and_no_single_partition(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "MapInPandas" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "SinglePartition" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(analytics.streams_by_region(spark, sf001))
    assert "artist_names" not in p and "track_name" not in p and "source" not in p


def test_date_prefix_is_pushed(spark, sf001):
    from pyspark.sql import functions as F

    lines = read_table(spark, sf001, "chart_lines").where(F.col("file_path").startswith("charts/2024-03-01/"))
    assert "StringStartsWith(file_path,charts/2024-03-01/)" in plan(lines)


def test_page_selection_is_one_shuffle(spark, sf001):
    from chartloom.sources.fansite import fan_pages

    p = plan(fan_pages(spark, sf001))
    assert p.count("Exchange") == 1 and "WindowGroupLimit" in p
