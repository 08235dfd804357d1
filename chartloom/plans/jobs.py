"""Daily jobs of the chart warehouse.

Stages are the same as a daily cycle: chart files are normalised and staged
per chart date; catalogue ids never landed are resolved into documents;
documents are flattened into staged entity CSVs per run date; fan-site pages
become information and review documents; and the eight warehouse tables are
rebuilt from every staged date.  Each function takes the Spark session and
the folder of raw tables and writes under that dataset's work folder."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartloom.functions import chart_date_from_path
from chartloom.operators import catalogue as cat_ops
from chartloom.operators.catalogue import ACCEPTED_CATALOGUE_CTE, CATALOGUE_ROWS_CTE
from chartloom.operators.charts import CHART_FACTS_CTE, CHART_ROWS_CTE
from chartloom.operators.fansite import ACCEPTED_FANSITE_CTE, FANSITE_ROWS_CTE
from chartloom.operators import charts as chart_ops
from chartloom.operators import fansite as fan_ops
from chartloom.operators import fetch as fetch_ops
from chartloom.operators import pages as page_ops
from chartloom.operators.loading import TABLES, build_table
from chartloom.plans.layout import Layout
from chartloom.plans.sinks import RunTable, VersionedTable, observed_rows, write_dated_csv, write_dated_parquet
from chartloom.sources.api import api_responses, latest_answers, unpack_items, with_status
from chartloom.sources.catalogue import catalogue_docs, parse_documents
from chartloom.sources.fansite import info_docs, latest_pages, parse_info, review_docs, review_lists
from chartloom.sources.objects import landed_keys_of, object_keys
from chartloom.sources.staged import scan_staged_csv
from chartloom.sources.tables import read_table

log = logging.getLogger("chartloom")

CATALOGUE_ENTITIES = ("track", "album", "artist", "track_artist", "track_chart")
FANSITE_ENTITIES = ("information", "tags", "reviews")
REVIEW_BUCKETS = 64


def _entity_counts(parts: dict[str, DataFrame]) -> DataFrame:
    counted = [
        df.groupBy("run_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("entity"), "run_date", "rows")
        for name, df in parts.items()
    ]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- charts


def chart_lines_for(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Chart lines, optionally of some chart dates only; a path-prefix test
    per date reaches the Parquet scan as a pushed filter."""
    lines = read_table(spark, tables_dir, "chart_lines")
    if dates is None:
        return lines
    in_dates = F.lit(False)
    for d in dates:
        in_dates = in_dates | F.col("file_path").startswith(f"charts/{d}/")
    return lines.where(in_dates)


def chart_daily_ingest(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Normalise each chart date's files into one chart table, stage it as
    CSV per chart date (replacing only those dates), archive the raw lines of
    those dates unchanged, and log line counts per file and in total.  A
    date without files yields no rows and no error."""
    layout = Layout.of(spark, tables_dir)
    lines = chart_lines_for(spark, tables_dir, dates)
    rows = chart_ops.normalize_chart(lines)
    per_file = rows.groupBy("chart_date", "file_path").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    VersionedTable(spark, layout.state("chart_file_counts")).write(per_file)
    total = write_dated_csv(rows, layout.staged("charts"), "chart_date")
    log.info("chart ingest: %s lines staged", total)
    archive = lines.withColumn("chart_date", F.split("file_path", "/").getItem(1))
    write_dated_parquet(archive, layout.raw("charts"), "chart_date")
    return rows


def advance_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next business date, stored as the cursor the next cycle reads."""
    cursor = chart_ops.run_date_cursor(read_table(spark, tables_dir, "chart_lines"))
    table = VersionedTable(spark, Layout.of(spark, tables_dir).state("run_date"))
    table.write(cursor)
    return table.read()


def stored_run_date(spark: SparkSession, tables_dir: str):
    """The next date recorded by the last cycle, or None."""
    table = VersionedTable(spark, Layout.of(spark, tables_dir).state("run_date"))
    if table.current() is None:
        return None
    row = table.read().first()
    return row["next_date"] if row else None


# ---------------------------------------------------------------- catalogue


def catalogue_fetch(spark: SparkSession, tables_dir: str, k: int = 3, dates=None, max_attempts: int = 3, fetch=None) -> DataFrame:
    """Resolve never-landed ids and land their documents; see `fetch_documents`."""
    resolved, _ = fetch_documents(spark, tables_dir, k, dates, max_attempts, fetch)
    return resolved.select("kind", "requested_id", "status", "returned_id", "name")


def fetch_documents(
    spark: SparkSession, tables_dir: str, k: int = 3, dates=None, max_attempts: int = 3, fetch=None, landed: DataFrame | None = None, cycle=None
) -> tuple[DataFrame, DataFrame]:
    """Resolve ids never landed: tracks of the chart lines, then the albums and artists
    those name.  Requests name at most 20 ids of one kind.

    Answers come from the recorded responses, or from `fetch(kind, ids)`, a caller's
    function that returns a JSON text or None for each id.  Its answers are kept as
    they come, so a run of the same `cycle` (a date; by default the latest chart date)
    asks nothing twice; ids that failed in `max_attempts` earlier cycles are not asked
    for again.  Each ok document is landed under its requested id and run date, and
    every outcome is noted; see `retry_ids`.  A run only adds its own rows.  Returns the
    resolved ids and the landed documents."""
    layout = Layout.of(spark, tables_dir)
    lines = chart_lines_for(spark, tables_dir, dates)
    landed = landed_keys_of(object_keys(spark, tables_dir)) if landed is None else landed
    wanted = fetch_ops.wanted_track_ids(lines, landed)
    ids, outcomes, requests = ["kind", "requested_id"], RunTable(spark, layout.state("outcomes")), RunTable(spark, layout.state("requests"))
    if cycle is None:
        cycle = max(map(str, dates)) if dates else chart_ops.run_date_cursor(lines).first()["last_date"]
    day = F.lit(None if cycle is None else str(cycle)).cast("date")
    if fetch is None:
        responses = api_responses(spark, tables_dir)
        answers = latest_answers(unpack_items(responses))
        resolved = fetch_ops.resolve_wanted(wanted, landed, lambda _: answers).checkpoint(eager=True)
        requests.append(fetch_ops.request_batches(resolved, k).withColumn("cycle", day))
        attempts = fetch_ops.request_counts(responses).withColumn("kind", F.regexp_replace("kind", "s$", ""))
    else:
        past = outcomes.history().where((F.col("cycle") < day) & (F.col("status") != "ok")) if outcomes.present() else None
        tried = None if past is None else past.groupBy(*ids).agg(F.count_distinct("cycle").alias("attempts"))

        def ask(asked: DataFrame) -> DataFrame:
            if tried is not None:
                asked = asked.join(tried.where(F.col("attempts") >= max_attempts), ids, "left_anti")
            batches = fetch_ops.request_batches(asked, k).withColumn("cycle", day).checkpoint(eager=True)
            requests.append(batches)
            items = fetch_ops.enrich_batches(batches, fetch, answers=f"{layout.raw('answers')}/{cycle}").checkpoint(eager=True)
            return with_status(items.withColumn("requested_at", day.cast("timestamp_ntz")))

        resolved = fetch_ops.resolve_wanted(wanted, landed, ask).checkpoint(eager=True)
        attempts = resolved.select(*ids, F.lit(1).cast("bigint").alias("attempts"))
        if tried is not None:
            attempts = attempts.unionByName(tried).groupBy(*ids).agg(F.sum("attempts").alias("attempts"))
    docs = resolved.where(F.col("status") == "ok").select(
        F.concat(F.lit("raw/catalogue/"), F.col("kind"), F.lit("s/"), F.col("requested_id"), F.lit(".json")).alias("object_key"),
        "kind",
        "run_date",
        "payload",
    )
    RunTable(spark, layout.raw("catalogue_fetched")).append(docs.withColumn("cycle", day))
    noted = resolved.select(*ids, "status", "error_status").join(attempts, ids, "left")
    outcomes.append(noted.withColumns({"attempts": F.coalesce("attempts", F.lit(0)), "cycle": day}))
    for r in resolved.groupBy("kind", "status").count().collect():
        log.info("catalogue fetch %s %s: %d", r["kind"], r["status"], r["count"])
    return resolved, docs


def retry_ids(spark: SparkSession, tables_dir: str, max_attempts: int = 3) -> DataFrame:
    """Ids whose last answer was an error or a null item: kind, requested_id, status,
    error_status, attempts, and whether they are to be asked for again (retry) or
    have had `max_attempts` requests."""
    latest = RunTable(spark, Layout.of(spark, tables_dir).state("outcomes")).read(["kind", "requested_id"])
    failed = latest.where(F.col("status").isin("error", "null")).drop("cycle")
    return failed.withColumn("retry", F.col("attempts") < max_attempts)


def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the documents of newly fetched ids unchanged, keyed by
    requested id and run date; a rerun of a date replaces only that date.  Ids
    answered with an error or nothing count as failed."""
    layout = Layout.of(spark, tables_dir)
    rows = fetch_ops.land_raw_rows(spark, tables_dir)
    written = write_dated_parquet(rows, layout.raw("catalogue_landed"), "run_date")
    failed = fetch_ops.route_error_items_of(api_responses(spark, tables_dir)).count()
    log.info("land_raw: %s documents landed, %d failed", written, failed)
    return rows


def stage_catalogue(
    spark: SparkSession, tables_dir: str, entities=CATALOGUE_ENTITIES, run_dates=None, fetched: DataFrame | None = None, layout: Layout | None = None, chart_dates=None
) -> dict[str, DataFrame]:
    """Flatten landed documents and chart lines into staged entity CSVs, one
    set per run date, replacing only the run dates present.  `run_dates`
    limits the work to documents landed on those dates, `chart_dates` to charts of
    those dates (by default the same); `fetched` adds documents that a run has just
    landed."""
    chart_dates = run_dates if chart_dates is None else chart_dates
    layout = layout or Layout.of(spark, tables_dir)

    def parsed(kind):
        docs = catalogue_docs(spark, tables_dir, (kind,))
        if run_dates is not None:
            docs = docs.where(F.col("run_date").isin([F.lit(d).cast("date") for d in run_dates]))
        if fetched is not None:
            docs = docs.unionByName(fetched.where(F.col("kind") == kind).select(*docs.columns))
        return parse_documents(docs)

    parts = {}
    if "track" in entities:
        parts["track"] = cat_ops.flatten_track_of(parsed("track")).select("run_date", *TABLES["track"].columns)
    if "album" in entities:
        parts["album"] = cat_ops.flatten_album_of(parsed("album")).select("run_date", *TABLES["album"].columns)
    if "artist" in entities:
        parts["artist"] = cat_ops.flatten_artist_of(parsed("artist")).select("run_date", *TABLES["artist"].columns)
    if "track_artist" in entities:
        parts["track_artist"] = cat_ops.bridge_of(parsed("track")).select("run_date", *TABLES["track_artist"].columns)
    if "track_chart" in entities:
        rows = chart_ops.normalize_chart(chart_lines_for(spark, tables_dir, chart_dates))
        parts["track_chart"] = rows.select(*TABLES["track_chart"].columns).withColumn("run_date", F.col("chart_date"))
    for name, df in parts.items():
        cols = [c for c in df.columns if c != "run_date"] + ["run_date"]
        write_dated_csv(df.select(*cols), layout.staged(name), "run_date", complete=(chart_dates if name == "track_chart" else run_dates) is None)
    return parts


def catalogue_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every run date's entity CSVs and report the staged rows per (entity, run_date)."""
    parts = stage_catalogue(spark, tables_dir)
    return _entity_counts(parts)


# ---------------------------------------------------------------- fan site


def _pages_of(spark: SparkSession, tables_dir: str, track_ids: DataFrame | None) -> DataFrame:
    pages = read_table(spark, tables_dir, "fan_pages")
    if track_ids is not None:
        pages = pages.join(track_ids.select("track_id").distinct(), "track_id", "left_semi")
    return latest_pages(pages)


def _information_documents(info: DataFrame, run_date: Column) -> DataFrame:
    payload = F.to_json(F.struct("listeners", F.coalesce(F.col("length").cast("string"), F.lit("")).alias("length"), "genres", "page_url", "introduction"))
    return info.select(
        F.concat(F.lit("raw/fansite/information/"), F.col("track_id"), F.lit(".json")).alias("object_key"),
        run_date.alias("run_date"),
        payload.alias("payload"),
    )


def scrape_info_documents(spark: SparkSession, tables_dir: str, track_ids: DataFrame | None = None) -> DataFrame:
    """One information document per track page, landed in the raw layer
    under raw/fansite/information/<track id>.json and the page's fetch date.
    `track_ids` limits the scrape to those tracks (a day's new tracks)."""
    layout = Layout.of(spark, tables_dir)
    info = page_ops.scrape_info_of(_pages_of(spark, tables_dir, track_ids)).checkpoint(eager=True)
    docs = _information_documents(info, F.to_date("fetched_at"))
    RunTable(spark, layout.raw("information")).append(docs)
    return info.drop("fetched_at")


def scrape_review_documents(spark: SparkSession, tables_dir: str, track_ids: DataFrame | None = None) -> DataFrame:
    """Typed reviews of every landed review page (or those of `track_ids`);
    each track's list is nested into its review document and merged into the
    stored documents.  Pages without HTML are counted."""
    layout = Layout.of(spark, tables_dir)
    pages = _pages_of(spark, tables_dir, track_ids)
    scraped = page_ops.scraped_reviews_of(pages).checkpoint(eager=True)
    all_pages = read_table(spark, tables_dir, "fan_pages").where(F.col("kind") == "reviews")
    failed = all_pages.where(F.col("html").isNull()).select("track_id", "page").distinct().count()
    log.info("review pages without html: %d", failed)
    nested = page_ops.collect_reviews_of(scraped)
    docs = nested.select(
        F.concat(F.lit("raw/fansite/reviews/"), F.col("track_id"), F.lit(".json")).alias("object_key"),
        F.to_json(F.create_map(F.col("track_id"), F.transform("reviews", lambda r: F.struct(r["review"].alias("review"), F.date_format(r["date"], "yyyy-MM-dd HH:mm").alias("date"), r["likes"].alias("likes"))))).alias("payload"),
    )
    RunTable(spark, layout.raw("scraped_reviews")).append(docs)
    upsert_reviews(spark, tables_dir, scraped)
    return scraped


def _stored_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed review list of each track (track_id, reviews)."""
    lists = review_lists(review_docs(spark, tables_dir))
    latest = lists.groupBy("track_id").agg(F.max("run_date").alias("run_date"))
    return lists.join(latest, ["track_id", "run_date"], "left_semi").dropDuplicates(["track_id", "run_date"])


def review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track's current reviews, one row per entry in list order (seq): the list
    scraped last, or the landed one of tracks never scraped."""
    stored = _stored_lists(spark, tables_dir).select("track_id", F.posexplode("reviews").alias("p", "r")).select(
        "track_id", F.col("p").cast("bigint").alias("seq"), F.col("r.review").alias("review"), F.col("r.date").alias("date"), F.col("r.likes").alias("likes")
    )
    table = RunTable(spark, Layout.of(spark, tables_dir).state("scraped_lists"))
    if not table.present():
        return stored
    scraped = table.read(["track_id"])
    return scraped.unionByName(stored.join(scraped.select("track_id").distinct(), "track_id", "left_anti"))


def upsert_reviews(spark: SparkSession, tables_dir: str, scraped: DataFrame) -> DataFrame:
    """Put scraped review lists in the place of the stored ones: a scraped track's
    whole list replaces the stored one, other tracks keep theirs.  Lists that earlier
    runs scraped count as stored.  Only the scraped lists are written; `review_store`
    reads the latest list of each track."""
    table = RunTable(spark, Layout.of(spark, tables_dir).state("scraped_lists"))
    counts = _stored_lists(spark, tables_dir).select("track_id", F.coalesce(F.size("reviews"), F.lit(0)).cast("bigint").alias("reviews"))
    counted = F.count(F.lit(1)).cast("bigint").alias("reviews")
    if table.present():
        # Rows of this run must not count as earlier ones when the result is read.
        earlier = table.read(["track_id"]).groupBy("track_id").agg(counted).checkpoint(eager=True)
        counts = counts.join(earlier, "track_id", "left_anti").unionByName(earlier)
    new_rows = scraped.select(
        "track_id",
        (F.col("page").cast("bigint") * F.lit(1 << 20) + F.col("pos")).alias("seq"),
        "review",
        F.date_format("date", "yyyy-MM-dd HH:mm").alias("date"),
        F.col("likes").cast("string").alias("likes"),
    )
    table.append(new_rows)
    new_counts = new_rows.groupBy("track_id").agg(counted).withColumn("source", F.lit("new"))
    kept = counts.join(new_counts, "track_id", "left_anti").withColumn("source", F.lit("stored"))
    return new_counts.unionByName(kept).select("track_id", "source", "reviews")


def upsert_review_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the reviews scraped from every landed review page into the stored review documents; one row per track with its source and list length."""
    scraped = page_ops.scraped_reviews(spark, tables_dir).checkpoint(eager=True)
    return upsert_reviews(spark, tables_dir, scraped)


def stage_fansite(
    spark: SparkSession, tables_dir: str, entities=FANSITE_ENTITIES, run_dates=None, scraped: DataFrame | None = None, layout: Layout | None = None
) -> dict[str, DataFrame]:
    """Information and tag CSVs per run date (replacing only those dates),
    and the review rows of every track's latest document, each track in one of
    `REVIEW_BUCKETS` folders.  `run_dates` limits information and tags to
    documents landed on those dates; `scraped` adds information documents that
    a run has just landed."""
    layout = layout or Layout.of(spark, tables_dir)
    infos, docs = info_docs(spark, tables_dir), review_docs(spark, tables_dir)
    if run_dates is not None:
        wanted = [F.lit(d).cast("date") for d in run_dates]
        infos, docs = infos.where(F.col("run_date").isin(wanted)), docs.where(F.col("run_date").isin(wanted))
    if scraped is not None:
        infos = infos.unionByName(scraped.select(*infos.columns))
    parsed, complete = parse_info(infos), run_dates is None
    parts = {}
    if "information" in entities:
        parts["information"] = fan_ops.information_rows(parsed)
        write_dated_csv(parts["information"].select(*TABLES["information"].columns, "run_date"), layout.staged("information"), "run_date", complete)
    if "tags" in entities:
        parts["tags"] = fan_ops.tag_rows(parsed)
        write_dated_csv(parts["tags"].select(*TABLES["tags"].columns, "run_date"), layout.staged("tags"), "run_date", complete)
    if "reviews" in entities:
        parts["reviews"] = fan_ops.review_rows(docs)
        latest = fan_ops.staged_review_rows(review_docs(spark, tables_dir)).select(*TABLES["reviews"].columns)
        bucket = F.pmod(F.xxhash64("track_id"), F.lit(REVIEW_BUCKETS)).alias("bucket")
        write_dated_csv(latest.select("*", bucket), layout.staged("reviews"), "bucket", complete=True)
    return parts


def fansite_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage information, tag and review rows and report the rows per (entity, run_date)."""
    return _entity_counts(stage_fansite(spark, tables_dir))


# ---------------------------------------------------------------- loads

STAGING = {
    **{e: ("catalogue", e) for e in CATALOGUE_ENTITIES},
    **{e: ("fansite", e) for e in FANSITE_ENTITIES},
}


def load_table(spark: SparkSession, tables_dir: str, name: str, stage: bool = True, layout: Layout | None = None) -> DataFrame:
    """Rebuild one warehouse table from every staged file: typed, rows
    failing a cast or NOT NULL rejected (kept with their reasons), exact
    duplicates removed, rows numbered; the new version is written before it
    replaces the old one."""
    spec = TABLES[name]
    layout = layout or Layout.of(spark, tables_dir)
    if stage:
        group, entity = STAGING[name]
        (stage_catalogue if group == "catalogue" else stage_fansite)(spark, tables_dir, (entity,))
    staged = scan_staged_csv(spark, layout.staged(name), spec.columns).select(*spec.columns)
    before = Observation(f"{name}_accepted")
    rows, rejected = build_table(staged, spec, before)
    table = VersionedTable(spark, layout.table(name))
    written = table.write(rows, spec.partition_by)
    n_rejected = VersionedTable(spark, layout.rejects(name)).write(rejected)
    log.info("%s: %s accepted before de-duplication, %s rows loaded, %s rejected", name, observed_rows(before), written, n_rejected)
    out = table.read()
    cols = (["id"] if spec.numbered else []) + spec.columns
    return out.select(*cols)


def load_track(spark, tables_dir):
    """Rebuild the track table; see `load_table`."""
    return load_table(spark, tables_dir, "track")


def load_album(spark, tables_dir):
    """Rebuild the album table (partial release dates padded to the first day); see `load_table`."""
    return load_table(spark, tables_dir, "album")


def load_artist(spark, tables_dir):
    """Rebuild the artist table; see `load_table`."""
    return load_table(spark, tables_dir, "artist")


def load_track_artist(spark, tables_dir):
    """Rebuild the track-to-artist bridge (distinct pairs, no id column); see `load_table`."""
    return load_table(spark, tables_dir, "track_artist")


def load_track_chart(spark, tables_dir):
    """Rebuild the chart fact table, partitioned by chart date; see `load_table`."""
    return load_table(spark, tables_dir, "track_chart")


def load_information(spark, tables_dir):
    """Rebuild the track information table; see `load_table`."""
    return load_table(spark, tables_dir, "information")


def load_tags(spark, tables_dir):
    """Rebuild the track tag table; see `load_table`."""
    return load_table(spark, tables_dir, "tags")


def load_reviews(spark, tables_dir):
    """Rebuild the reviews table from each track's latest review file, without de-duplication across files; see `load_table`."""
    return load_table(spark, tables_dir, "reviews")


def read_staged(spark: SparkSession, tables_dir: str, entity: str = "track") -> DataFrame:
    """Stage one entity and read back every staged file under its prefix."""
    stage_catalogue(spark, tables_dir, (entity,))
    spec = TABLES[entity]
    return scan_staged_csv(spark, Layout.of(spark, tables_dir).staged(entity), spec.columns)


# ---------------------------------------------------------------- model

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(),
          "release_date": T.DateType(), "minute": T.TimestampNTZType()}

# Tables of the model that no job fills: genres and the album-genre link.
UNUSED_TABLES = {
    "genre": T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)]),
    "album_genre": T.StructType(
        [T.StructField("id", T.LongType(), False), T.StructField("album_id", T.StringType(), False), T.StructField("genre_id", T.LongType(), False)]
    ),
}


def model_schemas() -> dict[str, T.StructType]:
    """Spark schemas of every table of the warehouse model, including the unused genre tables."""
    out = {}
    for name, spec in TABLES.items():
        fields = [T.StructField("id", T.LongType(), False)] if spec.numbered else []
        fields += [T.StructField(f.name, _TYPES[f.kind], not f.required) for f in spec.fields]
        out[name] = T.StructType(fields)
    return {**out, **UNUSED_TABLES}


def create_tables(spark: SparkSession, warehouse_dir: str, replace: bool = False) -> DataFrame:
    """Create the model's empty tables under `warehouse_dir`, keeping existing
    ones or replacing them with a new empty version, including the unused
    genre tables.  Returns one row per table with its action."""
    rows = []
    for name, schema in model_schemas().items():
        table = VersionedTable(spark, f"{warehouse_dir.rstrip('/')}/{name}")
        present = table.current() is not None
        if present and not replace:
            rows.append((name, len(schema.fields), "kept"))
            continue
        table.write(spark.createDataFrame([], schema))
        rows.append((name, len(schema.fields), "replaced" if present else "created"))
    return spark.createDataFrame(rows, "table string, columns int, action string")


# ---------------------------------------------------------------- end to end


def _next_refresh(spark: SparkSession, tables_dir: str, cursor: VersionedTable):
    """The stored next date, or at first the earliest chart date."""
    if cursor.current() is not None:
        return cursor.read().first()["next_date"]
    return read_table(spark, tables_dir, "chart_lines").agg(F.min(chart_date_from_path("file_path"))).first()[0]


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=None, fetch=None) -> DataFrame:
    """One business date end to end: the date's charts, the ids new that date and
    their catalogue documents, the fan-site pages of the new tracks, and the eight
    warehouse tables.  Without a date, the one after the last refreshed comes next, at
    first the earliest chart date.

    The first refresh stages every landed document, later ones only those of their
    date, each with the documents fetched and pages scraped in the run.  What an
    earlier refresh fetched is not requested again.  Staging and tables are the
    refresh's own: staging replaces only the date's partitions, reviews come from the
    review store, and tables are rebuilt from every staged date, so rerunning a date
    changes nothing."""
    own = Layout(f"{Layout.of(spark, tables_dir).root}/refresh")
    cursor = VersionedTable(spark, own.state("next_date"))
    run_date = _next_refresh(spark, tables_dir, cursor) if run_date is None else run_date
    day = str(run_date)
    today = F.lit(day).cast("date")
    landed_dates = None if cursor.current() is None else [day]
    clock = [time.perf_counter()]

    def step(name):
        now = time.perf_counter()
        log.info("daily_refresh %s: %s took %.1f s", day, name, now - clock[0])
        clock[0] = now

    chart_daily_ingest(spark, tables_dir, [day])
    step("chart ingest")
    bucket = landed_keys_of(object_keys(spark, tables_dir))
    landed, fetched_before = bucket, RunTable(spark, own.state("fetched"))
    if fetched_before.present():
        earlier = fetched_before.history().where(F.col("day") < today)
        landed = landed.select("kind", "id").unionByName(earlier.select("kind", "id"))
    _, fetched = fetch_documents(spark, tables_dir, dates=[day], fetch=fetch, landed=landed, cycle=day)
    fetched_before.append(fetched.select("kind", F.regexp_extract("object_key", r"([^/]+)\.json$", 1).alias("id"), today.alias("day")))
    step("catalogue fetch")
    stage_catalogue(spark, tables_dir, run_dates=landed_dates, fetched=fetched.withColumn("run_date", today), layout=own, chart_dates=[day])
    step("catalogue staging")
    new_ids = fetch_ops.new_track_ids_of(chart_lines_for(spark, tables_dir, [day]), bucket).checkpoint(eager=True)
    info = _information_documents(scrape_info_documents(spark, tables_dir, new_ids), today)
    step("information pages")
    scrape_review_documents(spark, tables_dir, new_ids)
    step("review pages")
    stage_fansite(spark, tables_dir, ("information", "tags"), landed_dates, info, own)
    reviews = review_store(spark, tables_dir).select(*TABLES["reviews"].columns).distinct()
    write_dated_csv(reviews.withColumn("store", F.lit("merged")), own.staged("reviews"), "store", complete=True)
    step("fan-site staging")
    out = []
    for name in TABLES:
        table = load_table(spark, tables_dir, name, stage=False, layout=own)
        out.append(table.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table"), "rows"))
        step(f"load {name}")
    stored = _next_refresh(spark, tables_dir, cursor) if cursor.current() is not None else None
    if stored is None or str(stored) <= day:
        cursor.write(spark.range(1).select(F.date_add(today, 1).alias("next_date")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.withColumn("run_date", today)


# Reference SQL (DuckDB, raw tables as views under their names).
CHART_DAILY_INGEST_SQL = "WITH " + CHART_ROWS_CTE + r"""
SELECT file_path, line_no, track_id, track_name, now_rank, peak_rank, previous_rank, total_days_on_chart,
       stream_count, region, chart_date
FROM chart_rows"""

LOAD_TRACK_CHART_SQL = "WITH " + CHART_FACTS_CTE + r"""
SELECT row_number() OVER (ORDER BY track_id NULLS FIRST, now_rank NULLS FIRST, peak_rank NULLS FIRST,
         previous_rank NULLS FIRST, total_days_on_chart NULLS FIRST, stream_count NULLS FIRST,
         region NULLS FIRST, chart_date NULLS FIRST) AS id,
       track_id, now_rank, peak_rank, previous_rank, total_days_on_chart, stream_count, region, chart_date
FROM facts"""

ADVANCE_RUN_DATE_SQL = r"""
SELECT max(TRY_CAST(string_split(file_path, '/')[2] AS DATE)) AS last_date,
       CAST(max(TRY_CAST(string_split(file_path, '/')[2] AS DATE)) + INTERVAL 1 DAY AS DATE) AS next_date
FROM chart_lines"""

LOAD_TRACK_SQL = "WITH " + ACCEPTED_CATALOGUE_CTE + r"""
SELECT row_number() OVER (ORDER BY track_id NULLS FIRST, album_id NULLS FIRST, name NULLS FIRST, duration_ms NULLS FIRST) AS id,
       track_id, album_id, name, duration_ms
FROM tracks_acc"""

LOAD_ALBUM_SQL = "WITH " + ACCEPTED_CATALOGUE_CTE + r"""
SELECT row_number() OVER (ORDER BY album_id NULLS FIRST, name NULLS FIRST, total_tracks NULLS FIRST, album_type NULLS FIRST,
         release_date NULLS FIRST, release_date_precision NULLS FIRST) AS id,
       album_id, name, total_tracks, album_type, release_date, release_date_precision
FROM albums_acc"""

LOAD_ARTIST_SQL = "WITH " + ACCEPTED_CATALOGUE_CTE + r"""
SELECT row_number() OVER (ORDER BY artist_id NULLS FIRST, name NULLS FIRST, type NULLS FIRST) AS id, artist_id, name, type
FROM artists_acc"""

LOAD_TRACK_ARTIST_SQL = "WITH " + ACCEPTED_CATALOGUE_CTE + r"""
SELECT track_id, artist_id FROM bridge_acc"""

LOAD_INFORMATION_SQL = "WITH " + ACCEPTED_FANSITE_CTE + r"""
SELECT row_number() OVER (ORDER BY track_id NULLS FIRST, listeners NULLS FIRST, length NULLS FIRST, page_url NULLS FIRST,
         introduction NULLS FIRST) AS id,
       track_id, listeners, length, page_url, introduction
FROM information_acc"""

LOAD_TAGS_SQL = "WITH " + ACCEPTED_FANSITE_CTE + r"""
SELECT row_number() OVER (ORDER BY track_id NULLS FIRST, tags NULLS FIRST) AS id, track_id, tags FROM tags_acc"""

LOAD_REVIEWS_SQL = "WITH " + ACCEPTED_FANSITE_CTE + r"""
SELECT row_number() OVER (ORDER BY track_id NULLS FIRST, review NULLS FIRST, date NULLS FIRST, likes NULLS FIRST) AS id,
       track_id, review, date, likes
FROM reviews_acc"""

FANSITE_TRANSFORM_SQL = "WITH " + FANSITE_ROWS_CTE + r"""
SELECT 'information' AS entity, run_date, CAST(count(*) AS BIGINT) AS rows FROM info_typed GROUP BY run_date
UNION ALL SELECT 'tags', run_date, CAST(count(*) AS BIGINT) FROM tag_rows GROUP BY run_date
UNION ALL SELECT 'reviews', run_date, CAST(count(*) AS BIGINT) FROM rev_rows GROUP BY run_date"""

CATALOGUE_TRANSFORM_SQL = "WITH " + CATALOGUE_ROWS_CTE + ", " + CHART_ROWS_CTE + r"""
SELECT 'track' AS entity, run_date, CAST(count(*) AS BIGINT) AS rows FROM track_docs GROUP BY run_date
UNION ALL SELECT 'album', run_date, CAST(count(*) AS BIGINT) FROM album_docs GROUP BY run_date
UNION ALL SELECT 'artist', run_date, CAST(count(*) AS BIGINT) FROM artist_docs GROUP BY run_date
UNION ALL SELECT 'track_artist', run_date, CAST(count(*) AS BIGINT) FROM bridge_rows GROUP BY run_date
UNION ALL SELECT 'track_chart', chart_date, CAST(count(*) AS BIGINT) FROM chart_rows GROUP BY chart_date"""
