"""Streaming restarts and sink round trips.

The feeds are copies of the smallest tables split into files, written by the
test to simulate arrival in several steps.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from epitally.plans import counters, messages
from epitally.sources import bulletins as src
from epitally.sources.results import read_results, read_staged, write_results, write_staged
from epitally.streaming import counter_feed, tables, topics


def split_table(path, folder, parts):
    """Write the table's rows as ``parts`` files in reverse order of position (late rows first)."""
    table = pq.read_table(path)
    n = table.num_rows
    size = -(-n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(n - (i + 1) * size if n - (i + 1) * size > 0 else 0,
                            size if n - (i + 1) * size > 0 else n - i * size)
        files.append((os.path.join(folder, f"part-{i:03d}.parquet"), chunk))
    return files


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_counter_stream_restart_matches_batch(spark, small_dir, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    files = split_table(os.path.join(small_dir, "national_bulletins.parquet"), source, 3)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    paths = {k: os.path.join(scratch, k) for k in ("current", "quarantine", "ckpt", "weekly")}
    counter_feed.run(spark, source, paths["current"], paths["quarantine"], paths["ckpt"],
                     weekly_path=paths["weekly"], max_files_per_trigger=1)
    pq.write_table(files[2][1], files[2][0])
    for _ in range(2):  # the second run finds nothing new and must change nothing
        counter_feed.run(spark, source, paths["current"], paths["quarantine"], paths["ckpt"],
                         weekly_path=paths["weekly"], max_files_per_trigger=1)
        current = counter_feed.read_current(spark, paths["current"])
        assert same_rows(current, counters.counter_feed_current(spark, small_dir))
        weekly = counter_feed.read_weekly(spark, paths["weekly"])
        assert same_rows(weekly, counters.weekly_counter_means(spark, small_dir))
        quarantine = counter_feed.read_quarantine(spark, paths["quarantine"])
        assert same_rows(quarantine, counters.counter_feed_quarantine(spark, small_dir))


def test_relay_and_hourly_counts_restart(spark, small_dir, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    files = split_table(os.path.join(small_dir, "feed_messages.parquet"), source, 3)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    cells, ck1 = os.path.join(scratch, "cells"), os.path.join(scratch, "ck1")
    counts, ck2 = os.path.join(scratch, "counts"), os.path.join(scratch, "ck2")
    topics.run_relay(spark, source, cells, ck1, max_files_per_trigger=1)
    topics.run_hourly_counts(spark, source, counts, ck2, max_files_per_trigger=1)
    pq.write_table(files[2][1], files[2][0])
    topics.run_relay(spark, source, cells, ck1, max_files_per_trigger=1)
    topics.run_hourly_counts(spark, source, counts, ck2, max_files_per_trigger=1)

    raw = messages.read_messages(spark, small_dir)
    out = spark.read.parquet(cells)
    expected = raw.filter("topic = 'hbase1'").select("partition", "offset").distinct()
    assert out.count() == expected.count() == out.select("row_key").distinct().count()
    assert same_rows(out.select("partition", "offset"), expected)
    assert out.filter("table != 't' OR family != 'c'").count() == 0

    from pyspark.sql import functions as F
    brute = (raw.dropDuplicates(["topic", "partition", "offset"])
             .groupBy("topic", topics.hour_of(F.col("timestamp")).alias("window_start"))
             .agg(F.count(F.lit(1)).alias("messages")))
    assert same_rows(topics.read_hourly_counts(spark, counts), brute)


def test_hourly_counts_have_one_file_a_day(spark, scratch):
    """Copies count once, and messages without a topic or time in groups of their own."""
    source, counts = os.path.join(scratch, "in"), os.path.join(scratch, "counts")
    # Made-up messages: 30 topics in every hour of four days, the first day's sent twice.
    times = spark.range(4 * 24 * 30).selectExpr("concat('t', id % 30) topic", "1 partition", "id offset", "'k' key", "'v' value",
                                                "timestamp_ntz '2023-01-01 00:30:00' + make_dt_interval(0, int(id / 30)) timestamp")
    odd = spark.sql("select string(null) topic, 1 partition, 0L offset, 'k' key, 'v' value, timestamp_ntz '2023-01-01 00:10:00' timestamp "
                    "union all select 't', 1, 1L, 'k', 'v', null")
    times.union(times.where("offset < 720")).union(odd).coalesce(1).write.parquet(source)
    topics.run_hourly_counts(spark, source, counts, os.path.join(scratch, "ck"))

    found = {tuple(row) for row in topics.read_hourly_counts(spark, counts).collect()}
    hours = {(f"t{i}", dt.datetime(2023, 1, day, hour), 1) for i in range(30) for day in range(1, 5) for hour in range(24)}
    assert found == hours | {(None, dt.datetime(2023, 1, 1), 1), ("t", None, 1)}
    days = glob.glob(f"{counts}/version=*/day=*")
    assert len(days) == 5 and all(len(glob.glob(f"{day}/*.parquet")) == 1 for day in days)


def test_result_files_round_trip_and_refuse_overwrite(spark, small_dir, scratch):
    df = counters.weekly_counter_means(spark, small_dir)
    path = os.path.join(scratch, "weekly")
    write_results(df, path)
    back = read_results(spark, path, df.schema)
    assert same_rows(back, df)
    with pytest.raises(AnalysisException):
        write_results(df, path)


def test_staged_feed_round_trip(spark, small_dir, odd_dir, scratch):
    for i, folder in enumerate([small_dir, odd_dir]):
        staged = src.staged_rows(src.read_bulletins(spark, folder))
        path = os.path.join(scratch, f"staged{i}")
        write_staged(staged, path)
        assert same_rows(read_staged(spark, path, src.STAGED_COLUMNS), staged)


def test_batch_upsert_is_idempotent(spark, small_dir, scratch):
    raw = src.read_bulletins(spark, small_dir)
    path = os.path.join(scratch, "current")
    for _ in range(2):
        counter_feed.upsert_current(spark, raw, path, os.path.join(scratch, "quarantine"))
        assert same_rows(counter_feed.read_current(spark, path), counters.counter_feed_current(spark, small_dir))


def test_upsert_survives_a_stop_while_writing(spark, scratch):
    """A version without its end marker, as a stopped job leaves it, hides no earlier row."""
    path = os.path.join(scratch, "table")

    def put(rows):
        tables.upsert(spark, path, spark.createDataFrame(rows, "key long, day string, n long"), "day",
                      lambda r: r.groupBy("key", "day").agg({"n": "max"}).withColumnRenamed("max(n)", "n"))

    def now():
        return sorted(tuple(r) for r in tables.read_table(spark, path).select("key", "day", "n").collect())

    put([(1, "a", 1), (2, "a", 1), (3, "b", 1)])
    put([(1, "a", 5)])
    assert now() == [(1, "a", 5), (2, "a", 1), (3, "b", 1)]
    os.remove(os.path.join(path, "version=000000000002", "_SUCCESS"))
    assert now() == [(1, "a", 1), (2, "a", 1), (3, "b", 1)]
    for _ in range(2):
        put([(1, "a", 5)])
        assert now() == [(1, "a", 5), (2, "a", 1), (3, "b", 1)]


def test_quarantine_keeps_all_deliveries(spark, scratch):
    def delivery(*notes):
        rows = [("unknown", "RA1", "1", "1", None, None, None, None, note, dt.datetime(2023, 1, 1)) for note in notes]
        return spark.createDataFrame(rows, src.BULLETIN_SCHEMA)

    current, quarantine = os.path.join(scratch, "current"), os.path.join(scratch, "quarantine")
    counter_feed.upsert_current(spark, delivery("first", "second", "second"), current, quarantine, 1)
    counter_feed.upsert_current(spark, delivery("second", "third"), current, quarantine, 2)
    assert counter_feed.read_quarantine(spark, quarantine).count() == 3


def test_result_files_keep_empty_text_and_null_apart(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " a, \"b\" "), (None, "c")], "n int, text string")
    path = os.path.join(scratch, "result")
    write_results(df, path)
    assert same_rows(read_results(spark, path, df.schema), df)


def test_delays_ignore_clock_changes(spark):
    row = ("RA1", "2023-03-11T12:00:00", dt.datetime(2023, 3, 12, 13, 0))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        typed = spark.createDataFrame([row], "area string, report_time string, received_at timestamp_ntz")
        assert [r["delay_hours"] for r in counters.late_rows(typed).collect()] == [25.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
