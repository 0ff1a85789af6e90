"""Streaming queries run to completion over a table, returning their final result.

Each call runs the continuous job with an ``availableNow`` trigger on fresh
table and checkpoint folders below the session's checkpoint root, then reads
the job's output back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.session import run_folder, table_path
from epitally.streaming import case_counts, counter_feed, topics


def streaming_counter_feed_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current counter table as maintained by the streaming upsert job."""
    root = run_folder(spark, "counter_feed")
    counter_feed.run(spark, table_path(tables_dir, "national_bulletins"), f"{root}/current",
                     f"{root}/quarantine", f"{root}/checkpoint")
    return counter_feed.read_current(spark, f"{root}/current")


def streaming_weekly_counter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly counter means as restated by the streaming job."""
    root = run_folder(spark, "weekly_means")
    counter_feed.run(spark, table_path(tables_dir, "national_bulletins"), f"{root}/current",
                     f"{root}/quarantine", f"{root}/checkpoint", weekly_path=f"{root}/weekly")
    return counter_feed.read_weekly(spark, f"{root}/weekly")


def topic_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per topic and producer hour, from the streaming count job."""
    root = run_folder(spark, "hourly_counts")
    topics.run_hourly_counts(spark, table_path(tables_dir, "feed_messages"), f"{root}/counts",
                             f"{root}/checkpoint")
    return topics.read_hourly_counts(spark, f"{root}/counts")


def relay_topic_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells written by the relay of topic hbase1."""
    root = run_folder(spark, "relay")
    topics.run_relay(spark, table_path(tables_dir, "feed_messages"), f"{root}/cells", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/cells").select("partition", "offset", "row_key", "table", "family", "value")


def topic_case_counts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest count per place and date, from the streaming job over topic hbase1."""
    root = run_folder(spark, "case_counts")
    case_counts.run(spark, table_path(tables_dir, "feed_messages"), f"{root}/current", f"{root}/quarantine", f"{root}/checkpoint")
    return case_counts.read_counts(spark, f"{root}/current")
