"""The topic log: messages with topic, partition, offset, key, value and producer time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.session import table_path

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
MESSAGE_ID = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, tables_dir: str, name: str = "feed_messages") -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, name))


FILE_FORMATS = ("parquet", "orc", "json", "csv")


def decoded_messages(raw: DataFrame) -> DataFrame:
    """Rows as a broker's connector delivers them, with binary key and value, as messages.

    Keys and values are UTF-8 text; bytes that are not become replacement
    characters.  The producer time becomes local time of the session's zone.
    """
    text = lambda name: F.decode(F.col(name), "UTF-8").alias(name) if dict(raw.dtypes)[name] == "binary" else F.col(name)
    return raw.select("topic", F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"),
                      text("key"), text("value"), F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def stream_messages(spark: SparkSession, source: str | None, source_format: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The topic log as a stream: files below ``source``, or a subscription through a connector.

    Any format that is not a file format is a connector's, for example ``kafka``
    with the options ``kafka.bootstrap.servers`` and ``subscribe``.
    """
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format in FILE_FORMATS:
        return reader.schema(MESSAGE_SCHEMA).load(source)
    return decoded_messages(reader.load(source) if source else reader.load())
