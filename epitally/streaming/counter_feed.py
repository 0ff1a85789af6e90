"""The current counter table and the weekly means, maintained as bulletins stream in.

Every micro-batch is typed with the batch rules: header copies and rows with
an unreadable report time go to the quarantine table, the rest are merged
into the current table by area and date (the revision received last wins,
whatever the arrival order, so a row arriving days late still replaces an
older revision).  The weekly job then restates each week whose increments the
batch can change: the week of every touched day and of the day after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.calendar import iso_week_year
from epitally.plans import counters
from epitally.sources import bulletins as src
from epitally.streaming.tables import read_table, stream_source_path, upsert, write_epoch
from epitally.session import checkpointed


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(src.BULLETIN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def merge_into_current(spark: SparkSession, batch: DataFrame, current_path: str) -> None:
    typed = src.typed_rows(batch, distinct=False).select(
        "area", "date", "healed", "swabs", "received_at", "report_time")
    upsert(spark, current_path, typed, "date",
           lambda rows: counters.latest_revision_rows(rows))


def upsert_current(spark: SparkSession, raw: DataFrame, current_path: str,
                   quarantine_path: str | None = None, batch_id: int = 0) -> None:
    """Batch form: merge a whole feed (or a day's delivery) into the current table."""
    if quarantine_path:
        write_epoch(src.quarantined_rows(raw, row_hash=True), quarantine_path, batch_id)
    merge_into_current(spark, raw, current_path)


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    return read_table(spark, current_path).select(*counters.CURRENT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined rows of all deliveries; a row sent again counts once."""
    return (spark.read.parquet(quarantine_path).select("area", "report_time", "received_at", "reason", "row_hash").distinct()
            .drop("row_hash"))


def _weeks_touched(dates: list[dt.date]) -> set[tuple[int, int]]:
    weeks = set()
    for d in dates:
        for day in (d, d + dt.timedelta(days=1)):
            iso = day.isocalendar()
            weeks.add((iso[0], iso[1]))
    return weeks


def restate_weeks(spark: SparkSession, current_path: str, weekly_path: str, dates: list[dt.date]) -> None:
    """Recompute the weekly means of the weeks that the touched days can change."""
    weeks = _weeks_touched(dates)
    if not weeks:
        return
    needed = set()
    for (y, w) in weeks:
        monday = dt.date.fromisocalendar(y, w, 1)
        needed.update(monday + dt.timedelta(days=i) for i in range(-1, 7))
    current = read_current(spark, current_path).filter(F.col("date").isin(sorted(needed)))
    incr = counters.daily_increments(current)
    week_keys = F.struct(iso_week_year("date"), F.weekofyear("date").cast("int"))
    wanted = F.array(*[F.struct(F.lit(y), F.lit(w)) for (y, w) in sorted(weeks)])
    restated = (counters.weekly_means(incr.filter(F.array_contains(wanted, week_keys)))
                .withColumn("_week_part", F.concat_ws("-", F.col("year").cast("string"), "week")))
    restated = checkpointed(restated)
    (restated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_week_part").parquet(weekly_path))


def read_weekly(spark: SparkSession, weekly_path: str) -> DataFrame:
    return spark.read.parquet(weekly_path).select("area", "year", "week", "healed", "swabs", "days")


def run(spark: SparkSession, source: str, current_path: str, quarantine_path: str, checkpoint: str,
        weekly_path: str | None = None, max_files_per_trigger: int | None = None,
        available_now: bool = True):
    """Start the job; with ``available_now`` it processes what is there and stops."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(src.quarantined_rows(df, row_hash=True), quarantine_path, epoch_id)
        merge_into_current(spark, df, current_path)
        if weekly_path:
            typed = src.typed_rows(df, distinct=False)
            dates = [r[0] for r in typed.select("date").distinct().collect()]
            restate_weeks(spark, current_path, weekly_path, dates)

    writer = (read_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
