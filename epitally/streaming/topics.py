"""Continuous jobs over the topic log.

* ``hourly_counts``: distinct messages per topic and producer hour.  Copies
  are removed by a stateful de-duplication on (topic, partition, offset); the
  counts are a streaming aggregate in update mode whose changed rows are
  upserted into a table partitioned by day.  No watermark is set, because a
  message may arrive days late and must still count in its own hour; pass
  ``watermark`` to bound the state when lateness is known to be bounded.
* ``relay_cells``: every message of one topic stored once as a cell of a
  wide-column table, through the exactly-once file sink (or any sink format).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.revisions import latest_revision
from epitally.sources.messages import FILE_FORMATS, MESSAGE_ID, stream_messages
from epitally.streaming.tables import read_table, stream_source_path, upsert

RELAY_TOPIC = "hbase1"
CELL_TABLE = "t"
CELL_FAMILY = "c"


def read_stream(spark: SparkSession, source: str | None, max_files_per_trigger: int | None = None,
                source_format: str = "parquet", source_options: dict[str, str] | None = None) -> DataFrame:
    """Messages from files or from a broker, see ``stream_messages``."""
    options = dict(source_options or {})
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    files = source_format in FILE_FORMATS
    return stream_messages(spark, stream_source_path(spark, source) if files else source, source_format, options)


def hour_of(ts: F.Column) -> F.Column:
    """The timestamp truncated to the hour, kept without a time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_counts(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    if watermark:
        stream = stream.withWatermark("timestamp", watermark)
    distinct = stream.dropDuplicates(MESSAGE_ID)
    return (distinct.groupBy("topic", hour_of(F.col("timestamp")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages")))


def run_hourly_counts(spark: SparkSession, source: str | None, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True, **source_settings):
    def batch(df: DataFrame, epoch_id: int) -> None:
        rows = (df.withColumn("day", F.to_date("window_start"))
                .withColumn("_epoch", F.lit(epoch_id).cast("long")))
        # The update-mode row holds the key's full count, so the latest epoch wins.
        # A day has 24 rows a topic at most; they are merged in one task and written to one file.
        upsert(spark, table, rows, "day",
               lambda r: latest_revision(r.repartition("day"), ["day", "topic", "window_start"], ["_epoch"], ["messages", "_epoch"]))

    writer = (hourly_counts(read_stream(spark, source, max_files_per_trigger, **source_settings)).writeStream
              .outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select("topic", "window_start", "messages")


def cells(stream: DataFrame, topic: str = RELAY_TOPIC) -> DataFrame:
    """One cell per distinct message of ``topic``: row key, table, family and the value unchanged."""
    picked = stream.filter(F.col("topic") == F.lit(topic)).dropDuplicates(["partition", "offset"])
    row_key = F.concat_ws(":", F.lit(topic), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return picked.select("partition", "offset", row_key.alias("row_key"),
                         F.lit(CELL_TABLE).alias("table"), F.lit(CELL_FAMILY).alias("family"), "value")


def run_relay(spark: SparkSession, source: str | None, sink: str, checkpoint: str, topic: str = RELAY_TOPIC,
              sink_format: str = "parquet", options: dict[str, str] | None = None,
              max_files_per_trigger: int | None = None, available_now: bool = True, **source_settings):
    """Relay the topic into cells.  File formats give exactly-once output through the sink's log."""
    writer = (cells(read_stream(spark, source, max_files_per_trigger, **source_settings), topic).writeStream
              .format(sink_format).options(**(options or {}))
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
