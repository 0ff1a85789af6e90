"""Batch checks of the topic log: redeliveries and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.running import max_before
from epitally.sources.messages import MESSAGE_ID, read_messages


def redeliveries(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def late(messages: DataFrame) -> DataFrame:
    distinct = messages.select(*MESSAGE_ID, "timestamp").dropDuplicates(MESSAGE_ID)
    ahead = max_before(distinct, ["topic", "partition"], "offset", "timestamp", "_ahead")
    seconds = F.expr("cast(cast(_ahead - timestamp as interval second) as decimal(18, 6))")
    return (ahead.filter(F.col("timestamp") < F.col("_ahead"))
            .select(*MESSAGE_ID, "timestamp", seconds.cast("double").alias("lag_seconds")))


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, with the number of copies."""
    return redeliveries(read_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose producer time is earlier than that of an earlier offset of their partition."""
    return late(read_messages(spark, tables_dir))
