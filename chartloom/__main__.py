"""Command line: run one job over a folder of raw tables.

    python -m chartloom top_tracks /data/raw
    python -m chartloom load_track_chart /data/raw --conf spark.checkpoint.dir=hdfs:///shared/ck
    python -m chartloom daily_refresh /data/raw --date 2024-03-02 --output /data/reports/refresh

Without --output the first rows are printed; with it the result is written
as Parquet to a new folder (the command refuses an existing one)."""

from __future__ import annotations

import argparse
import inspect
import sys

from chartloom.operators import analytics, catalogue, charts, fansite, fetch, history, links, movement, pages, profile, quality, similarity
from chartloom.plans import backfill, checks, dashboard, jobs, repair, reviews
from chartloom.sources import api, catalogue as catalogue_source, charts as chart_source, fansite as fansite_source, objects
from chartloom.streaming import charts as chart_stream, reviews as review_stream

JOBS = {
    fn.__name__: fn
    for fn in (
        analytics.streams_by_region, analytics.daily_streams_by_region, analytics.top_tracks, analytics.top_tracks_by_region,
        analytics.top_artists, analytics.genre_stream_share, analytics.genre_share_by_region, analytics.label_share,
        history.chart_entries, history.artist_region_reach, history.rank_trajectory, history.tag_trends, quality.catalogue_gaps,
        catalogue.catalogue_versions, catalogue.flatten_track, catalogue.flatten_album, catalogue.flatten_artist,
        catalogue.track_artist_bridge, catalogue.referenced_ids, checks.typed_load_filter, charts.late_chart_files,
        checks.run_counts, fansite.flatten_reviews, fansite.track_information, fansite.track_tags,
        fetch.new_track_ids, fetch.merge_new_ids, fetch.shard_rows, fetch.batch_ids, checks.route_error_items,
        links.track_artist_names, links.linked_track_names, links.linked_artist_names, links.linked_track_ids,
        links.restrict_to_new_tracks, links.one_artist_per_track, links.track_urls, links.latest_review_per_track,
        links.review_watermark_join, links.review_refresh_urls, pages.extract_track_page, pages.extract_introduction,
        pages.expand_review_pages, pages.extract_reviews, pages.collect_reviews,
        chart_source.scan_chart_csv, catalogue_source.scan_entity_json, fansite_source.scan_info_json,
        fansite_source.scan_reviews_json, objects.file_manifest, objects.landed_keys, api.unpack_batch_response,
        jobs.chart_daily_ingest, jobs.advance_run_date, jobs.catalogue_fetch, jobs.catalogue_transform, jobs.land_raw,
        jobs.fansite_transform, jobs.scrape_info_documents, jobs.scrape_review_documents, jobs.upsert_review_docs,
        jobs.load_track, jobs.load_album, jobs.load_artist, jobs.load_track_artist, jobs.load_track_chart,
        jobs.load_information, jobs.load_tags, jobs.load_reviews, jobs.read_staged, jobs.daily_refresh,
        similarity.region_similarity, similarity.artist_collaborations, movement.rising_tracks, movement.weekly_charts,
        quality.chart_file_gaps, profile.release_age_streams, dashboard.track_profile,
        backfill.backfill_cycles, repair.repair_uploads, reviews.append_newer_reviews,
        chart_stream.incremental_chart_ingest, chart_stream.streaming_streams_by_region, review_stream.streaming_review_extract,
    )
}


def main(argv=None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="chartloom", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the raw tables as Parquet datasets")
    parser.add_argument("--date", help="business date for daily_refresh, or a single chart date for chart_daily_ingest")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; by default the cluster's")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    from chartloom.session import build_session

    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, app_name=f"chartloom-{args.job}", conf=conf)
    fn = JOBS[args.job]
    kwargs = {}
    if args.date:
        params = inspect.signature(fn).parameters
        if "run_date" in params:
            kwargs["run_date"] = args.date
        elif "dates" in params:
            kwargs["dates"] = [args.date]
        else:
            parser.error(f"{args.job} takes no date")
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
