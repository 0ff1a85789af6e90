"""The newest case count of every place and date, kept up to date from the topic's messages.

A message's value is a line ``province,country,M/d/yy,count``.  Lines that
cannot be read go to a quarantine table.  The message with the latest producer
time wins, whatever the order of arrival, so copies and late messages change
nothing and a restart may read a batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.names import entity_name, normalize_name
from epitally.functions.text import split_csv_line
from epitally.operators.revisions import latest_revision
from epitally.streaming.tables import read_table, upsert, write_epoch
from epitally.streaming.topics import RELAY_TOPIC, read_stream

KEY = ["entity", "country", "date"]
NEWEST = ["timestamp", "partition", "offset"]


def parsed_counts(messages: DataFrame) -> DataFrame:
    """Messages with the ``entity``, ``country``, ``date`` and ``count`` of their line, and whether it is ``valid``."""
    fields = split_csv_line(F.col("value"))
    province, country, day, count = (F.get(fields, i) for i in range(4))
    date = F.when(day.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), F.try_to_timestamp(day, F.lit("M/d/yy"))).cast("date")
    number = F.when(count.rlike(r"^-?[0-9]+\z"), count.try_cast("long"))
    valid = (F.size(fields) == 4) & (normalize_name(country) != "") & date.isNotNull() & number.isNotNull()
    return messages.select("*", entity_name(province, country).alias("entity"), normalize_name(country).alias("country"),
                           date.alias("date"), number.alias("count"), F.coalesce(valid, F.lit(False)).alias("valid"))


def run(spark: SparkSession, source: str | None, table: str, quarantine: str, checkpoint: str, topic: str = RELAY_TOPIC,
        max_files_per_trigger: int | None = None, available_now: bool = True, **source_settings):
    """Start the job on a topic; with ``available_now`` it processes what is there and stops."""
    def batch(messages: DataFrame, epoch_id: int) -> None:
        parsed = parsed_counts(messages)
        write_epoch(parsed.where("not valid").select("topic", "partition", "offset", "key", "value", "timestamp"),
                    quarantine, epoch_id)
        upsert(spark, table, parsed.where("valid").select(*KEY, F.col("count").alias("value"), *NEWEST), "date",
               lambda rows: latest_revision(rows, KEY, NEWEST, ["value", *NEWEST]))

    messages = read_stream(spark, source, max_files_per_trigger, **source_settings).where(F.col("topic") == topic)
    writer = messages.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current table: one row per place and date."""
    return read_table(spark, table).select(*KEY, "value", "timestamp")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Messages that could not be read, each once."""
    return spark.read.parquet(quarantine).dropDuplicates(["topic", "partition", "offset"]).drop("epoch")
