"""Exports of the four headline results: documents and topic messages.

Each export goes through the written result: the result is written as
headerless CSV, read back with its schema and then shaped, as a downstream
loader of the result files would do.  The written copy also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.functions.numbers import java_double_column
from epitally.operators.ordinals import ordinals
from epitally.plans import clusters, counters, regional
from epitally.session import run_folder
from epitally.sources.wide_series import load_series
from epitally.sources.results import read_results, write_results

WEEKLY_MEANS_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("week", T.StringType()), T.StructField("healed", T.DoubleType()),
    T.StructField("swabs", T.DoubleType()), T.StructField("days", T.LongType())])
REGIONAL_STATS_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("week", T.StringType()), T.StructField("max", T.LongType()),
    T.StructField("min", T.LongType()), T.StructField("avg", T.DoubleType()),
    T.StructField("dev_std", T.DoubleType())])
CLUSTERS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("state", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("cluster", T.IntegerType())])

WEEKLY_MEANS_FIELDS = {"area": "Area", "year": "Year", "week": "Week", "healed": "Healed",
                       "swabs": "Swabs", "days": "Days"}
REGIONAL_STATS_FIELDS = {"continent": "Continent", "year": "Year", "week": "Week", "max": "MaxValue",
                         "min": "MinValue", "avg": "Avg", "dev_std": "DevStd"}
CLUSTERS_FIELDS = {"year": "Year", "month": "Month", "state": "State", "country": "Country",
                   "cluster": "Cluster"}

# Result name, key columns and schema of each published result, in publishing order.
PUBLISHED = [
    ("weekly_counter_means", ["area", "year", "week"], WEEKLY_MEANS_SCHEMA),
    ("regional_weekly_stats", ["continent", "year", "week"], REGIONAL_STATS_SCHEMA),
    ("monthly_trend_clusters", ["year", "month", "state", "country"], CLUSTERS_SCHEMA),
    ("monthly_trend_clusters_model", ["year", "month", "state", "country"], CLUSTERS_SCHEMA),
]
TOPIC = "hbase1"


def round_trip(spark: SparkSession, df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Write ``df`` as a result file and read it back with ``schema``."""
    path = run_folder(spark, name)
    write_results(df.select(*schema.fieldNames()), path)
    return read_results(spark, path, schema)


def as_documents(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f) for c, f in fields.items()])


def message_value(df: DataFrame) -> F.Column:
    """The row's fields in column order joined by commas.

    Integers and strings are cast in the JVM; doubles use the shortest
    round-trip text in Java's layout, formatted in Arrow batches because the
    JVM's conversion is not always the shortest.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        text = java_double_column(c) if isinstance(field.dataType, T.DoubleType) else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def result_messages(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    numbered = ordinals(df.withColumn("_result", F.lit(name)), ["_result"], [F.col(k).asc() for k in keys])
    return numbered.select(F.lit(TOPIC).alias("topic"), F.lit(name).alias("result"),
                           F.col("ordinal").cast("string").alias("key"),
                           message_value(df).alias("value"))


def export_weekly_means_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """weekly_counter_means rows as documents (Area, Year, Week, Healed, Swabs, Days)."""
    result = round_trip(spark, counters.weekly_counter_means(spark, tables_dir), WEEKLY_MEANS_SCHEMA,
                        "weekly_counter_means")
    return as_documents(result, WEEKLY_MEANS_FIELDS)


def export_regional_stats_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """regional_weekly_stats rows as documents (Continent, Year, Week, MaxValue, MinValue, Avg, DevStd)."""
    result = round_trip(spark, regional.regional_weekly_stats(spark, tables_dir), REGIONAL_STATS_SCHEMA,
                        "regional_weekly_stats")
    return as_documents(result, REGIONAL_STATS_FIELDS)


def export_trend_cluster_documents(spark: SparkSession, tables_dir: str, model: bool = False) -> DataFrame:
    """monthly_trend_clusters rows (or the model's, when chosen) as documents."""
    job = clusters.monthly_trend_clusters_model if model else clusters.monthly_trend_clusters
    name = "monthly_trend_clusters_model" if model else "monthly_trend_clusters"
    result = round_trip(spark, job(spark, tables_dir), CLUSTERS_SCHEMA, name)
    return as_documents(result, CLUSTERS_FIELDS)


def published_results(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four published results, each read back from its written result file."""
    series = load_series(spark, tables_dir).checkpointed()
    lookup = regional.region_lookup_clean(spark, tables_dir)
    results = {
        "weekly_counter_means": counters.weekly_counter_means(spark, tables_dir),
        "regional_weekly_stats": regional.regional_stats(series, lookup),
        "monthly_trend_clusters": clusters.fixed_seed_labels(series),
        "monthly_trend_clusters_model": clusters.model_labels(series),
    }
    return {name: round_trip(spark, results[name], schema, name) for name, _, schema in PUBLISHED}


def all_messages(results: dict[str, DataFrame]) -> DataFrame:
    """One message per row of the published results."""
    return reduce(DataFrame.unionByName, [result_messages(name, results[name], keys) for name, keys, _ in PUBLISHED])


def publish_results_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per row of the four results: topic, result name, ordinal key and CSV value."""
    return all_messages(published_results(spark, tables_dir))
