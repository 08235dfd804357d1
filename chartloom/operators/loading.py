"""Typed loads: validate staged text rows against a table's declared types
and NOT NULL flags, return accepted and rejected rows (with the failing
fields), remove exact duplicates and number the rows.

Staged files carry text, and an empty field loads as null, so validation
runs on text: every value is turned to text, '' becomes null, then each
field is converted.  A row fails when a required field is null or when a
non-empty value does not convert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import coerce_release_date, empty_to_null, parse_staged_minute, strict_int


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "string"  # string | int | bigint | date | release_date | minute
    required: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple
    numbered: bool = True
    distinct: bool = True
    partition_by: tuple = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _convert(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        return strict_int(text, kind)
    if kind == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    if kind == "release_date":
        return coerce_release_date(text)
    if kind == "minute":
        return parse_staged_minute(text)
    raise ValueError(kind)


def _as_text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dt == "timestamp_ntz" or dt == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm")
    return c.cast("string")


def validate(df: DataFrame, spec: TableSpec, keep=()) -> DataFrame:
    """Typed columns of `spec`, the same fields as landed text (prefixed
    `raw_`), and `reason`: the failing fields joined by ',' in declared
    order, '' when the row is accepted.  `keep` columns pass through (e.g.
    file path and line number for reporting)."""
    typed, raw, fails = [], [], []
    for f in spec.fields:
        landed = _as_text(df, f.name)
        text = empty_to_null(landed)
        value = _convert(text, f.kind)
        failed = text.isNotNull() & value.isNull()
        if f.required:
            failed = failed | text.isNull()
        typed.append(value.alias(f.name))
        raw.append(landed.alias("raw_" + f.name))
        fails.append(F.when(failed, F.lit(f.name)))
    return df.select(*keep, *typed, *raw, F.concat_ws(",", *fails).alias("reason"))


def split_rows(df: DataFrame, spec: TableSpec, keep=()) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected rows as landed text with the reason).
    Both come from one validated plan, so accepted plus rejected equals the
    input."""
    checked = validate(df, spec, keep)
    accepted = checked.where(F.col("reason") == "").select(*keep, *spec.columns)
    rejected = checked.where(F.col("reason") != "").select(
        *keep, *[F.col("raw_" + c).alias(c) for c in spec.columns], "reason"
    )
    return accepted, rejected


def accepted_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted, de-duplicated rows of a table without numbering: what a
    rebuilt table holds apart from its `id` column."""
    accepted, _ = split_rows(df, spec)
    return accepted.distinct() if spec.distinct else accepted


def number_rows(df: DataFrame, order_cols, id_col: str = "id") -> DataFrame:
    """Number rows 1..n in ascending order of `order_cols` (nulls first,
    strings by code point), without funnelling the table through one task.

    The rows are range-partitioned and sorted, then checkpointed so every
    later pass sees the same partitions.  Each partition's size gives its
    offset (a table with one row per partition, broadcast back), and a row's
    number is its partition offset plus its position inside the partition."""
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    local = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = local.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    row_id = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.select(row_id.alias(id_col), *df.columns)


# Warehouse tables: columns in load order with types and NOT NULL flags.
ALBUM = TableSpec(
    "album",
    (
        Field("album_id"),
        Field("name"),
        Field("total_tracks", "int"),
        Field("album_type"),
        Field("release_date", "release_date"),
        Field("release_date_precision"),
    ),
)
ARTIST = TableSpec("artist", (Field("artist_id"), Field("name"), Field("type")))
TRACK = TableSpec("track", (Field("track_id"), Field("album_id"), Field("name"), Field("duration_ms", "bigint")))
TRACK_ARTIST = TableSpec("track_artist", (Field("track_id"), Field("artist_id")), numbered=False)
TRACK_CHART = TableSpec(
    "track_chart",
    (
        Field("track_id"),
        Field("now_rank", "int"),
        Field("peak_rank", "int"),
        Field("previous_rank", "int"),
        Field("total_days_on_chart", "int"),
        Field("stream_count", "bigint"),
        Field("region"),
        Field("chart_date", "date"),
    ),
    partition_by=("chart_date",),
)
INFORMATION = TableSpec(
    "information",
    (
        Field("track_id"),
        Field("listeners", "bigint", required=False),
        Field("length", "bigint", required=False),
        Field("page_url"),
        Field("introduction", required=False),
    ),
)
TAGS = TableSpec("tags", (Field("track_id"), Field("tags")))
REVIEWS = TableSpec(
    "reviews",
    (
        Field("track_id"),
        Field("review"),
        Field("date", "minute", required=False),
        Field("likes", "bigint", required=False),
    ),
    distinct=False,
)

TABLES = {s.name: s for s in (ALBUM, ARTIST, TRACK, TRACK_ARTIST, TRACK_CHART, INFORMATION, TAGS, REVIEWS)}


def build_table(staged: DataFrame, spec: TableSpec, before_dedup=None) -> tuple[DataFrame, DataFrame]:
    """Rebuilt table rows (numbered when the table has an id) and rejects.
    `before_dedup`, an Observation, receives the accepted row count ahead of
    de-duplication when the rows are computed."""
    accepted, rejected = split_rows(staged, spec)
    if before_dedup is not None:
        accepted = accepted.observe(before_dedup, F.count(F.lit(1)).alias("rows"))
    rows = accepted.distinct() if spec.distinct else accepted
    if spec.numbered:
        rows = number_rows(rows, spec.columns)
    return rows, rejected
