"""Counter feed: typed bulletins, the current table, increments and weekly means.

Flow: raw bulletins -> typed rows -> current table (latest revision per area
and date) -> increments over the previous calendar day -> weekly or monthly
means.  The current table is one aggregate with a map-side partial step; the
increments are a window per area, whose partition holds at most one row per
day; the weekly means group by area, week-year and week, which the window's
partitioning on area already satisfies, so no further shuffle is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.calendar import iso_week_year, month_of, week_label, year_of
from epitally.operators.deltas import calendar_increments
from epitally.operators.revisions import latest_revision
from epitally.session import run_folder
from epitally.sources import bulletins as src
from epitally.sources.results import read_staged, write_staged

# Preference among revisions of one area and day: received last, then the later
# report-time text, then the greater counters.
REVISION_PREFERENCE = ["received_at", "report_time", "healed", "swabs"]
CURRENT_COLUMNS = ["area", "date", "healed", "swabs", "received_at"]


# -- building blocks -------------------------------------------------------

def merge_current(typed: DataFrame) -> DataFrame:
    """One row per area and date holding the revision received last."""
    merged = latest_revision(typed, ["area", "date"], REVISION_PREFERENCE, ["healed", "swabs", "received_at"])
    return merged.select(*CURRENT_COLUMNS)


def latest_revision_rows(rows: DataFrame) -> DataFrame:
    """Reduce typed rows (area, date, healed, swabs, received_at, report_time) to the winning revision,
    keeping the report time so that the result can be merged again."""
    return latest_revision(rows, ["area", "date"], REVISION_PREFERENCE,
                           ["healed", "swabs", "received_at", "report_time"]) \
        .select("area", "date", "healed", "swabs", "received_at", "report_time")


def current_from_raw(raw: DataFrame) -> DataFrame:
    # The merge is idempotent, so exact copies need not be removed first.
    return merge_current(src.typed_rows(raw, distinct=False))


def daily_increments(current: DataFrame) -> DataFrame:
    incr = calendar_increments(current.select("area", "date", "healed", "swabs"),
                               ["area"], "date", ["healed", "swabs"])
    return incr.select("area", "date", "healed", "swabs", "after_gap")


def weekly_means(increments: DataFrame) -> DataFrame:
    """Mean increase per area and ISO week over the days reported."""
    return (increments
            .groupBy("area", iso_week_year("date").alias("year"), week_label("date").alias("week"))
            .agg(F.sum("healed").alias("_h"), F.sum("swabs").alias("_s"), F.count(F.lit(1)).alias("days"))
            .select("area", "year", "week",
                    (F.col("_h").cast("double") / F.col("days").cast("double")).alias("healed"),
                    (F.col("_s").cast("double") / F.col("days").cast("double")).alias("swabs"),
                    "days"))


def staged_weekly_means(staged: DataFrame) -> DataFrame:
    """Weekly means of a staged feed.  It has no arrival times, so the latest report of a day counts."""
    typed = src.typed_rows(staged.withColumn("received_at", F.lit(None).cast("timestamp_ntz")), distinct=False)
    current = latest_revision(typed, ["area", "date"], ["report_time", "healed", "swabs"], ["healed", "swabs"])
    return weekly_means(daily_increments(current))


def monthly_means(increments: DataFrame) -> DataFrame:
    return (increments
            .groupBy("area", year_of("date").alias("year"), month_of("date").alias("month"))
            .agg(F.sum("healed").alias("_h"), F.sum("swabs").alias("_s"), F.count(F.lit(1)).alias("days"))
            .select("area", "year", "month",
                    (F.col("_h").cast("double") / F.col("days").cast("double")).alias("healed"),
                    (F.col("_s").cast("double") / F.col("days").cast("double")).alias("swabs"),
                    "days"))


def gap_days(current: DataFrame) -> DataFrame:
    """Calendar days missing between an area's first and last reported day."""
    w = Window.partitionBy("area").orderBy("date")
    prev = F.lag("date").over(w)
    gaps = (current.select("area", "date", prev.alias("_prev"))
            .filter(F.datediff("date", "_prev") > 1))
    return gaps.select("area", F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("date", 1))).alias("date"))


def revision_conflicts(typed: DataFrame) -> DataFrame:
    return (typed.groupBy("area", "date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.count_distinct("healed").alias("healed_values"),
                 F.count_distinct("swabs").alias("swabs_values"))
            .filter(F.col("versions") >= 2))


def late_rows(typed: DataFrame, hours: float = 24.0) -> DataFrame:
    instant = src.report_instant(F.col("report_time"))
    # Subtracting leaves the session's clock changes out; both are local times without a zone.
    seconds = F.expr("cast(cast(received_at - _instant as interval second) as decimal(18, 6))")
    return (typed.withColumn("_instant", instant)
            .withColumn("delay_hours", (seconds * 1_000_000).cast("double") / F.lit(3_600_000_000.0))
            .filter(F.col("delay_hours") > hours)
            .select("area", "report_time", "received_at", "delay_hours"))


def revision_history(typed: DataFrame) -> DataFrame:
    """Every revision with its rank in the order by which the current table picks the last one."""
    revisions = Window.partitionBy("area", "date")
    return (typed.withColumn("rank", F.row_number().over(revisions.orderBy(*REVISION_PREFERENCE)).cast("long"))
            .withColumn("is_current", F.col("rank") == F.count(F.lit(1)).over(revisions))
            .select("area", "date", "rank", "report_time", "received_at", "healed", "swabs", "is_current"))


def first_weekly_means(typed: DataFrame) -> DataFrame:
    """Each area's weekly means as known when the week closed, at midnight before the next Monday.

    A Sunday's value is the base of Monday's increase, so a revision of it also
    counts for the next week, up to that week's own close.
    """
    monday = F.date_trunc("week", "date").cast("date")
    weeks = F.when(F.weekday("date") == 6, F.array(monday, F.date_add("date", 1))).otherwise(F.array(monday))
    known = (typed.withColumn("monday", F.explode(weeks))
             .where(F.col("received_at") < F.date_add("monday", 7).cast("timestamp_ntz")))
    then = latest_revision(known, ["area", "monday", "date"], REVISION_PREFERENCE, ["healed", "swabs"])
    increments = calendar_increments(then, ["area", "monday"], "date", ["healed", "swabs"])
    return weekly_means(increments.where(F.col("date") >= F.col("monday")))


def restatements(typed: DataFrame) -> DataFrame:
    """Each final weekly mean beside the one known at the week's close, and whether they differ."""
    measures = ["healed", "swabs", "days"]
    first = first_weekly_means(typed).select("area", "year", "week", *[F.col(m).alias(f"first_{m}") for m in measures])
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"first_{m}")) for m in measures])
    return (weekly_means(daily_increments(merge_current(typed))).join(first, ["area", "year", "week"], "left")
            .select("area", "year", "week", *[f"first_{m}" for m in measures], *measures, (~same).alias("restated")))


def all_area_increments(increments: DataFrame) -> DataFrame:
    return (increments.groupBy("date")
            .agg(F.sum("healed").alias("healed"), F.sum("swabs").alias("swabs"),
                 F.count(F.lit(1)).alias("areas")))


# -- queries ----------------------------------------------------------------

def counter_feed_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bulletin rows: report date, integer counters and whether each counter was readable."""
    return src.typed_rows(src.read_bulletins(spark, tables_dir))


def counter_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header copies and rows whose report time cannot be read, with the reason."""
    return src.quarantined_rows(src.read_bulletins(spark, tables_dir))


def counter_feed_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current counter table: per area and date, the revision received last."""
    return current_from_raw(src.read_bulletins(spark, tables_dir))


def counter_revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-days reported more than once, with versions and arrival span."""
    return revision_conflicts(counter_feed_typed(spark, tables_dir))


def counter_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing inside each area's reported span."""
    return gap_days(counter_feed_current(spark, tables_dir))


def late_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived more than a day after their report time."""
    return late_rows(counter_feed_typed(spark, tables_dir))


def counter_daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and date, the increase over the previous calendar day (whole value after a gap)."""
    return daily_increments(counter_feed_current(spark, tables_dir))


def all_area_daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All areas' increases added up per day."""
    return all_area_increments(counter_daily_increments(spark, tables_dir))


def counter_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily increase per area and calendar month."""
    return monthly_means(counter_daily_increments(spark, tables_dir))


def weekly_counter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily increase of recoveries and swabs per area and ISO week."""
    return weekly_means(counter_daily_increments(spark, tables_dir))


def stage_counter_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed reduced to report time, area and the two counters, text unchanged."""
    return src.staged_rows(src.read_bulletins(spark, tables_dir))


def staged_feed_weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed as comma-separated files and compute the weekly means from those."""
    path = run_folder(spark, "staged_feed")
    write_staged(stage_counter_feed(spark, tables_dir), path)
    return staged_weekly_means(read_staged(spark, path, src.STAGED_COLUMNS))


def counter_feed_current_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All revisions of every area and date in their order; the last is the one in the current table."""
    return revision_history(counter_feed_typed(spark, tables_dir))


def weekly_means_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and revised bulletins changed each weekly mean after its week had closed."""
    return restatements(src.typed_rows(src.read_bulletins(spark, tables_dir), distinct=False))
