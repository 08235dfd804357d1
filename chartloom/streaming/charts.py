"""Chart files as a stream.

Normalised lines are appended to a chart-date-partitioned table by an
exactly-once file sink.  Landings repeat and files are downloaded again, so
the table keeps every download with its `fetched_at`; the latest-download
rule picks the current rows when the table is read.  Replaying a batch only
adds copies, which the rule removes, so a restart at any point gives the
same final rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.analytics import DEFAULT_EXCLUDED
from chartloom.operators.charts import chart_facts, latest_normalized, normalize_lines
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import VersionedTable
from chartloom.streaming.sources import table_stream


def incremental_chart_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every chart line available now, then stop; returns the
    current normalised chart rows and records the next date to process."""
    layout = Layout.of(spark, tables_dir)
    out = layout.state("chart_stream")
    rows = normalize_lines(table_stream(spark, tables_dir, "chart_lines", max_files_per_trigger))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", layout.stream_checkpoint("chart_ingest"))
        .partitionBy("chart_date")
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    landed = spark.read.parquet(out)
    current = latest_normalized(landed)
    cursor = landed.select(F.max("chart_date").alias("last_date")).select("last_date", F.date_add("last_date", 1).alias("next_date"))
    VersionedTable(spark, layout.state("stream_run_date")).write(cursor)
    return current


def streaming_streams_by_region(spark: SparkSession, tables_dir: str, exclude_regions=DEFAULT_EXCLUDED, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-region totals kept current as chart files arrive.  Each
    micro-batch appends its lines to the landed table, recomputes the daily
    totals of only the chart dates it touched (late files count for their
    own date, re-downloads replace earlier versions) and publishes the new
    totals as a new version of the state."""
    layout = Layout.of(spark, tables_dir)
    landed_path = layout.state("region_stream_lines")
    daily_state = VersionedTable(spark, layout.state("region_daily_totals"))
    totals_state = VersionedTable(spark, layout.state("region_totals"))
    excluded = list(exclude_regions or [])

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").partitionBy("chart_date").parquet(landed_path)
        dates = [r["chart_date"] for r in batch.select("chart_date").distinct().collect()]
        if not dates:
            return
        landed = spark.read.parquet(landed_path)
        known = [d for d in dates if d is not None]
        in_batch = F.col("chart_date").isin(known)
        if len(known) < len(dates):
            in_batch = in_batch | F.col("chart_date").isNull()
        touched = landed.where(in_batch)
        facts = chart_facts(latest_normalized(touched))
        daily = facts.groupBy("region", "chart_date").agg(
            F.sum("stream_count").cast("bigint").alias("streams"), F.count(F.lit(1)).cast("bigint").alias("lines")
        )
        if daily_state.current() is not None:
            kept = daily_state.read().where(~F.coalesce(in_batch, F.lit(False)))
            daily = kept.unionByName(daily)
        daily_state.write(daily)
        totals = daily_state.read().groupBy("region").agg(
            F.sum("streams").cast("bigint").alias("streams"), F.sum("lines").cast("bigint").alias("lines")
        )
        totals_state.write(totals)

    rows = normalize_lines(table_stream(spark, tables_dir, "chart_lines", max_files_per_trigger))
    query = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", layout.stream_checkpoint("region_totals"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if totals_state.current() is None:
        return spark.createDataFrame([], "region string, streams bigint, lines bigint")
    # The state holds every region, so each call may leave out others.
    return totals_state.read().where(~F.col("region").isin(excluded)).select("region", "streams", "lines")
