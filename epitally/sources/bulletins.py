"""The counter feed: daily bulletins of cumulative recoveries and swab tests.

Every measure arrives as text.  Rows are typed with lenient counters (any
unreadable count is 0 and flagged), header copies and rows with an unreadable
report time are set aside, and exact re-sent copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.functions.numbers import lenient_long
from epitally.session import table_path

BULLETIN_SCHEMA = T.StructType([
    T.StructField("report_time", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("healed", T.StringType()),
    T.StructField("swabs", T.StringType()),
    T.StructField("hospitalised", T.StringType()),
    T.StructField("intensive_care", T.StringType()),
    T.StructField("deaths", T.StringType()),
    T.StructField("positives", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The columns kept when the feed is staged.
STAGED_COLUMNS = ["report_time", "area", "healed", "swabs"]

_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_bulletins(spark: SparkSession, tables_dir: str, name: str = "national_bulletins") -> DataFrame:
    """The raw feed, read with its fixed schema."""
    return spark.read.schema(BULLETIN_SCHEMA).parquet(table_path(tables_dir, name))


def read_bulletins_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feed as comma-separated files with a header, read with the fixed schema.

    Columns are taken by position; every measure stays text, so the lenient
    counter rules apply exactly as for the table form.  Copies of the header
    inside a file are kept as rows and set aside by the typing step.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in BULLETIN_SCHEMA.fields])
    df = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    arrival = F.col("received_at")
    readable = arrival.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    return df.withColumn("received_at", F.when(readable, F.to_timestamp_ntz(arrival)))


def is_header_copy() -> Column:
    """A copy of the header line: every text column holds its own name."""
    return (F.col("report_time") == "report_time") & (F.col("area") == "area")


def report_instant(rt: Column) -> Column:
    """The report time as a local timestamp (a date alone is midnight); null when unreadable."""
    full = rt.rlike(_DATE_TIME) & F.try_to_timestamp(rt, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    day = rt.rlike(_DATE_ONLY) & F.try_to_timestamp(rt, F.lit("yyyy-MM-dd")).isNotNull()
    return (F.when(full, F.to_timestamp_ntz(rt, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
            .when(day, F.to_timestamp_ntz(rt, F.lit("yyyy-MM-dd"))))


def _classified(raw: DataFrame) -> DataFrame:
    instant = report_instant(F.col("report_time"))
    reason = (F.when(is_header_copy(), F.lit("header"))
              .when(instant.isNull(), F.lit("bad_time")))
    return raw.withColumn("_reason", reason)


def typed_rows(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Usable rows with the date of the report and integer counters.

    ``distinct`` removes exact copies first (rows equal in all columns count
    once).  Merging revisions does not need it, because the merge is
    idempotent, so that path skips the extra shuffle.
    """
    src = raw.dropDuplicates() if distinct else raw
    healed, healed_ok = lenient_long("healed")
    swabs, swabs_ok = lenient_long("swabs")
    return (_classified(src).filter(F.col("_reason").isNull())
            .select("area", "report_time", "received_at",
                    F.to_date(report_instant(F.col("report_time"))).alias("date"),
                    healed.alias("healed"), swabs.alias("swabs"),
                    healed_ok.alias("healed_ok"), swabs_ok.alias("swabs_ok")))


def quarantined_rows(raw: DataFrame, row_hash: bool = False) -> DataFrame:
    """Distinct rows that cannot be used at all, with the reason.

    ``row_hash`` adds a hash of all columns, which tells rows apart that differ
    only in columns left out here.
    """
    extra = [F.xxhash64(*raw.columns).alias("row_hash")] if row_hash else []
    return (_classified(raw.dropDuplicates()).filter(F.col("_reason").isNotNull())
            .select("area", "report_time", "received_at", F.col("_reason").alias("reason"), *extra))


def staged_rows(raw: DataFrame) -> DataFrame:
    """The staged projection: report time, area and the two counters, text unchanged."""
    return raw.select(*STAGED_COLUMNS)
