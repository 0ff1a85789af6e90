"""Command-line jobs: ``python -m epitally <job> ...``.

Batch jobs read a folder of parquet tables (or wide CSV files for the series
and a CSV lookup) and write their result as headerless comma-separated files,
failing when the output folder exists.  Streaming jobs take a source folder,
output folders and a checkpoint folder, and run until stopped (or, with
``--available-now``, until the source is drained).
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import clusters, counters, delivery, exports, regional, reports
from epitally.session import build_session
from epitally.sources.bulletins import STAGED_COLUMNS, read_bulletins_csv
from epitally.sources.lookup import LOOKUP_SCHEMA, clean_lookup, read_lookup
from epitally.sources.results import append_documents, publish_messages, read_staged, write_results, write_staged, write_table
from epitally.sources.wide_series import load_series, read_wide_csv, series_set
from epitally.streaming import case_counts, counter_feed, topics


def _series(spark: SparkSession, args):
    if args.series_csv:
        tables = [read_wide_csv(spark, path, args.date_format) for path in args.series_csv]
        return series_set(reduce(DataFrame.unionByName, tables))
    return load_series(spark, args.tables)


def _lookup(spark: SparkSession, args) -> DataFrame:
    if args.lookup_csv:
        return clean_lookup(spark.read.schema(LOOKUP_SCHEMA).option("header", True).csv(args.lookup_csv))
    return clean_lookup(read_lookup(spark, args.tables))


def _weekly_means(spark: SparkSession, args) -> DataFrame:
    if args.staged_csv:
        return counters.staged_weekly_means(read_staged(spark, args.staged_csv, STAGED_COLUMNS))
    if not args.feed_csv:
        return counters.weekly_counter_means(spark, args.tables)
    current = counters.current_from_raw(read_bulletins_csv(spark, args.feed_csv))
    return counters.weekly_means(counters.daily_increments(current))


BATCH: dict[str, Callable[[SparkSession, argparse.Namespace], DataFrame]] = {
    "weekly-counter-means": _weekly_means,
    "regional-weekly-stats": lambda s, a: regional.regional_stats(_series(s, a).checkpointed(), _lookup(s, a), a.top or 100),
    "monthly-trend-clusters": lambda s, a: clusters.fixed_seed_labels(_series(s, a), a.top or clusters.TOP),
    "monthly-trend-clusters-model": lambda s, a: clusters.model_labels(_series(s, a), a.seed, a.top or clusters.TOP),
}


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs or [])


def _source_settings(args) -> dict:
    return {"source_format": args.source_format, "source_options": _options(args.source_option)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epitally")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in BATCH:
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder of parquet tables")
        p.add_argument("--series-csv", nargs="+", help="wide CSV files of cumulative series (header dates)")
        p.add_argument("--date-format", default="M/d/yy")
        p.add_argument("--feed-csv", help="CSV files of daily bulletins, for the weekly counter means")
        p.add_argument("--staged-csv", help="files written by stage-counter-feed, for the weekly counter means")
        p.add_argument("--lookup-csv", help="CSV lookup with columns name, region")
        p.add_argument("--output", required=True)
        p.add_argument("--top", type=int, help="places in the ranking (100, for clusters 50)")
        p.add_argument("--seed", type=int, default=1)
    p = sub.add_parser("wide-series-long")
    p.add_argument("--tables")
    p.add_argument("--series-csv", nargs="+")
    p.add_argument("--date-format", default="M/d/yy")
    p.add_argument("--output", required=True)
    p = sub.add_parser("death-lines")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True, help="long table of valid lines")
    p.add_argument("--quarantine", required=True, help="table of unreadable lines")
    p = sub.add_parser("counter-feed-current")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True, help="current table (created or updated)")
    p.add_argument("--quarantine")
    p.add_argument("--batch-id", type=int, help="a delivery's number; one that is sent again replaces its quarantine")
    p = sub.add_parser("stage-counter-feed")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("publish-results")
    p.add_argument("--tables", required=True)
    p.add_argument("--format", default="kafka")
    p.add_argument("--path")
    p.add_argument("--option", action="append")
    p = sub.add_parser("export-documents")
    p.add_argument("--tables", required=True)
    p.add_argument("--result", choices=["weekly", "regional", "clusters", "clusters-model", "countries"], required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--collection", required=True)
    p.add_argument("--format", default="mongodb")
    p.add_argument("--path")
    p.add_argument("--option", action="append")
    p = sub.add_parser("deliver-results", help="send all results, then check that every row arrived")
    p.add_argument("--tables", required=True)
    p.add_argument("--database", required=True)
    for name, fmt in (("topic", "kafka"), ("store", "mongodb")):
        p.add_argument(f"--{name}-format", default=fmt)
        p.add_argument(f"--{name}-path", help="folder, for file formats")
        p.add_argument(f"--{name}-option", action="append")
    p.add_argument("--output", required=True, help="report")
    p.add_argument("--differences", required=True, help="table of missing and unexpected rows")
    for name in ("counter-feed-stream", "relay-topic", "topic-hourly-counts", "topic-case-counts"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=name == "counter-feed-stream", help="folder of files; a broker needs none")
        if name != "counter-feed-stream":
            p.add_argument("--source-format", default="parquet", help="a file format, or a connector's such as kafka")
            p.add_argument("--source-option", action="append", help="name=value, for example subscribe=hbase1")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--quarantine")
        p.add_argument("--weekly")
        p.add_argument("--format", default="parquet")
        p.add_argument("--option", action="append")
        p.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(f"epitally-{args.job}")
    if args.job in BATCH:
        write_results(BATCH[args.job](spark, args), args.output)
    elif args.job == "wide-series-long":
        long = _series(spark, args).long("cumulative").withColumnRenamed("cumulative", "value")
        write_table(long.select("entity", "country", "date", "value"), args.output)
    elif args.job == "death-lines":
        from epitally.sources import series_lines as sl
        raw = sl.read_series_lines(spark, args.tables)
        write_table(sl.lines_long(sl.valid_lines(raw)), args.output)
        write_table(sl.quarantined_lines(raw), args.quarantine)
    elif args.job == "counter-feed-current":
        from epitally.sources.bulletins import read_bulletins
        counter_feed.upsert_current(spark, read_bulletins(spark, args.tables), args.output,
                                    args.quarantine, time.time_ns() if args.batch_id is None else args.batch_id)
    elif args.job == "stage-counter-feed":
        write_staged(counters.stage_counter_feed(spark, args.tables), args.output)
    elif args.job == "publish-results":
        msgs = exports.publish_results_to_topic(spark, args.tables)
        publish_messages(msgs, exports.TOPIC, args.format, _options(args.option), args.path)
    elif args.job == "export-documents":
        docs = {"weekly": exports.export_weekly_means_documents,
                "regional": exports.export_regional_stats_documents,
                "clusters": exports.export_trend_cluster_documents,
                "clusters-model": lambda s, t: exports.export_trend_cluster_documents(s, t, model=True),
                "countries": reports.country_report_documents}
        append_documents(docs[args.result](spark, args.tables), args.database, args.collection,
                         args.format, _options(args.option), args.path)
    elif args.job == "deliver-results":
        report, differing = delivery.deliver_and_audit(
            spark, args.tables, delivery.Destination(args.topic_format, args.topic_path, _options(args.topic_option)),
            delivery.Destination(args.store_format, args.store_path, _options(args.store_option)), args.database)
        write_results(report, args.output)
        write_table(differing, args.differences)
        if not differing.where("missing > 0").isEmpty():
            raise SystemExit(f"rows are missing at their destination, see {args.differences}")
    elif args.job == "counter-feed-stream":
        q = counter_feed.run(spark, args.source, args.output, args.quarantine or f"{args.output}_quarantine",
                             args.checkpoint, weekly_path=args.weekly, available_now=args.available_now)
        if not args.available_now:
            q.awaitTermination()
    elif args.job == "topic-case-counts":
        q = case_counts.run(spark, args.source, args.output, args.quarantine or f"{args.output}_quarantine", args.checkpoint,
                            available_now=args.available_now, **_source_settings(args))
        if not args.available_now:
            q.awaitTermination()
    elif args.job == "relay-topic":
        q = topics.run_relay(spark, args.source, args.output, args.checkpoint, sink_format=args.format,
                             options=_options(args.option), available_now=args.available_now, **_source_settings(args))
        if not args.available_now:
            q.awaitTermination()
    elif args.job == "topic-hourly-counts":
        q = topics.run_hourly_counts(spark, args.source, args.output, args.checkpoint,
                                     available_now=args.available_now, **_source_settings(args))
        if not args.available_now:
            q.awaitTermination()
