"""Result files, staged feeds, documents and topic messages.

Connectors to brokers and document stores are chosen by format name and
options, so that the same code writes to Kafka or MongoDB on a cluster that
has their connectors, and to plain files elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep text exactly as given: no trimming on write, quotes
# doubled inside quoted fields, nulls distinct from empty strings.
_EXACT_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
}
# In result files a null is \N, so that it differs from an empty string.
_RESULT_CSV = _EXACT_CSV | {"header": "false", "nullValue": "\\N"}


def write_results(df: DataFrame, path: str) -> None:
    """Comma-separated part files without a header; fails when ``path`` exists."""
    df.write.mode("errorifexists").options(**_RESULT_CSV).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A parquet table; fails when ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_results(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless result files back with their schema."""
    return spark.read.schema(schema).options(**_RESULT_CSV).option("mode", "FAILFAST").csv(path)


def write_staged(df: DataFrame, path: str) -> None:
    """Comma-separated files with one header line each; text unchanged, fields quoted when needed."""
    df.write.mode("errorifexists").options(**_EXACT_CSV).option("header", "true").csv(path)


def read_staged(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read staged files back as text rows, keeping null and empty text apart.

    Spark's CSV reader turns a quoted empty field into null, so the lines are
    split here instead: an unquoted empty field is null, ``""`` is ''.  Each
    file starts with one header line; a data row whose text equals the header
    (a header copy in the feed) is kept, so exactly one header-equal line per
    file is dropped.  Fields must not contain line breaks.
    """
    from pyspark.sql import functions as F

    from epitally.functions.text import split_csv_line_with_nulls

    header = ",".join(columns)
    lines = spark.read.text(path).withColumn("_file", F.input_file_name())
    data = lines.filter(F.col("value") != header)
    copies = (lines.filter(F.col("value") == header).groupBy("_file").count()
              .select(F.explode(F.array_repeat(F.lit(header), (F.col("count") - 1).cast("int"))).alias("value")))
    rows = data.select("value").unionByName(copies)
    fields = split_csv_line_with_nulls(F.col("value"))
    return rows.select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)])


def append_documents(docs: DataFrame, database: str, collection: str, fmt: str = "mongodb",
                     options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Append one document per row to ``database.collection``.

    With ``fmt='mongodb'`` the MongoDB Spark connector must be on the class
    path.  A file format (``json``, ``parquet``) writes below
    ``path/database/collection`` instead.
    """
    writer = docs.write.format(fmt).mode("append").options(**(options or {}))
    if path is None:
        writer.option("database", database).option("collection", collection).save()
    else:
        writer.save(f"{path.rstrip('/')}/{database}/{collection}")


def publish_messages(messages: DataFrame, topic: str, fmt: str = "kafka",
                     options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Append messages (key, value, result) to ``topic``; a failed send fails the job.

    With ``fmt='kafka'`` the result name travels as a message header and the
    connector's producer errors abort the write.  A file format appends below
    ``path/topic`` instead.
    """
    from pyspark.sql import functions as F

    if fmt == "kafka":
        payload = messages.select(
            F.col("key"), F.col("value"),
            F.array(F.struct(F.lit("result").alias("key"), F.col("result").cast("binary").alias("value")))
            .alias("headers"))
        (payload.write.format("kafka").options(**(options or {})).option("topic", topic)
         .option("includeHeaders", "true").save())
    else:
        target = f"{(path or '').rstrip('/')}/{topic}"
        messages.write.format(fmt).mode("append").options(**(options or {})).save(target)


def read_documents(spark: SparkSession, schema: T.StructType, database: str, collection: str, fmt: str = "mongodb",
                   options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """The documents of ``database.collection`` with the fields of ``schema``, as ``append_documents`` wrote them."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if path is None:
        return reader.option("database", database).option("collection", collection).load()
    return reader.load(f"{path.rstrip('/')}/{database}/{collection}")


def read_messages(spark: SparkSession, topic: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                  path: str | None = None) -> DataFrame:
    """All messages of ``topic`` as text (result, key, value), as ``publish_messages`` wrote them."""
    from pyspark.sql import functions as F

    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        return reader.load(f"{(path or '').rstrip('/')}/{topic}").select("result", "key", "value")
    named = F.filter("headers", lambda header: header["key"] == "result")
    return (reader.option("subscribe", topic).option("includeHeaders", "true").load()
            .select(F.get(named, 0)["value"].cast("string").alias("result"), F.col("key").cast("string"), F.col("value").cast("string")))
