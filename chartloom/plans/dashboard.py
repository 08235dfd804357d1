"""Tables written for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.analytics import facts_for
from chartloom.operators.catalogue import Catalogue
from chartloom.operators.fansite import FanSite
from chartloom.operators.profile import track_profile_of
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import VersionedTable


def track_profile(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Write the wide table of charted tracks; readers see the old one until the new one
    is complete."""
    table = VersionedTable(spark, Layout.of(spark, tables_dir).table("track_profile"))
    table.write(track_profile_of(facts_for(spark, tables_dir, **filters), Catalogue.of(spark, tables_dir), FanSite.of(spark, tables_dir)))
    return table.read()
