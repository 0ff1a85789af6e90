"""Delivering all results, and proving that they arrived.

Results go to a message topic and to document collections.  Both are then read
back and compared row by row with what was to be sent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.plans import exports
from epitally.session import checkpointed, run_folder
from epitally.sources.results import append_documents, publish_messages, read_documents, read_messages

MESSAGE = ["key", "value"]
#: The results that are delivered as documents, with the names of their fields.
DOCUMENTS = {"weekly_counter_means": exports.WEEKLY_MEANS_FIELDS, "regional_weekly_stats": exports.REGIONAL_STATS_FIELDS,
             "monthly_trend_clusters": exports.CLUSTERS_FIELDS}


@dataclass(frozen=True)
class Destination:
    """A connector's format and options for writing and reading; file formats also need a ``path``."""

    fmt: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def _rows(df: DataFrame, destination: str, result: F.Column, columns: list[str], sent: bool) -> DataFrame:
    """All fields of each row as one text, nulls included, and whether it is a row sent or one found."""
    return df.select(F.lit(destination).alias("destination"), result.alias("result"),
                     F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
                     F.lit(int(sent)).alias("sent"), F.lit(int(not sent)).alias("stored"))


def differences(rows: DataFrame) -> DataFrame:
    """How often each row was sent and found, and how many of it are missing or unexpected."""
    counted = rows.groupBy("destination", "result", "row").agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"))
    return counted.withColumns({"missing": F.greatest(F.col("sent") - F.col("stored"), F.lit(0)),
                                "unexpected": F.greatest(F.col("stored") - F.col("sent"), F.lit(0))})


def deliver(messages: DataFrame, documents: dict[str, DataFrame], topic: Destination, store: Destination, database: str) -> None:
    """Send the messages to their topic and each result's documents to the collection of its name."""
    publish_messages(messages, exports.TOPIC, topic.fmt, dict(topic.options), topic.path)
    for name, docs in documents.items():
        append_documents(docs, database, name, store.fmt, dict(store.options), store.path)


def audit(messages: DataFrame, documents: dict[str, DataFrame], topic: Destination, store: Destination,
          database: str) -> tuple[DataFrame, DataFrame]:
    """Compare what the destinations hold with what was to be sent.

    Returns a report with a row per destination and result, and the rows that are missing or unexpected.
    """
    spark = messages.sparkSession
    found = read_messages(spark, exports.TOPIC, topic.fmt, dict(topic.options), topic.path)
    rows = [_rows(df, "topic", F.col("result"), MESSAGE, sent) for df, sent in ((messages, True), (found, False))]
    for name, docs in documents.items():
        stored = read_documents(spark, docs.schema, database, name, store.fmt, dict(store.options), store.path)
        rows += [_rows(df, "documents", F.lit(name), docs.columns, sent) for df, sent in ((docs, True), (stored, False))]
    compared = checkpointed(differences(reduce(DataFrame.unionByName, rows)))
    expected = [("topic", name) for name, *_ in exports.PUBLISHED] + [("documents", name) for name in documents]
    totals = compared.groupBy("destination", "result").agg(*(F.sum(c).alias(c) for c in ("sent", "missing", "unexpected")))
    report = (spark.createDataFrame(expected, "destination string, result string").join(totals, ["destination", "result"], "full")
              .na.fill(0, ["sent", "missing", "unexpected"]))
    return report, compared.where((F.col("missing") > 0) | (F.col("unexpected") > 0)).select(
        "destination", "result", "row", "missing", "unexpected")


def deliver_and_audit(spark: SparkSession, tables_dir: str, topic: Destination, store: Destination,
                      database: str) -> tuple[DataFrame, DataFrame]:
    """Deliver the results to destinations that are empty so far, then audit them."""
    results = exports.published_results(spark, tables_dir)
    messages = checkpointed(exports.all_messages(results))
    documents = {name: exports.as_documents(results[name], fields) for name, fields in DOCUMENTS.items()}
    deliver(messages, documents, topic, store, database)
    return audit(messages, documents, topic, store, database)


def results_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver all results to files and report what is missing or unexpected there."""
    path = run_folder(spark, "delivery")
    report, _ = deliver_and_audit(spark, tables_dir, Destination("parquet", f"{path}/topics"), Destination("parquet", f"{path}/documents"), "epidemic")
    return report
