"""The hand-kept country-to-continent lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.functions.names import normalize_name
from epitally.session import table_path

LOOKUP_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
])


def read_lookup(spark: SparkSession, tables_dir: str, name: str = "region_lookup") -> DataFrame:
    """The raw lookup, read with its fixed schema."""
    return spark.read.schema(LOOKUP_SCHEMA).parquet(table_path(tables_dir, name))


def clean_lookup(raw: DataFrame) -> DataFrame:
    """Distinct (country, continent) pairs of normalised names.

    A country listed under two continents keeps both rows; joins on it then
    count the country in both continents.  No fuzzy matching is done.
    """
    return (raw.select(normalize_name("name").alias("country"),
                       normalize_name("region").alias("continent"))
            .dropDuplicates())
