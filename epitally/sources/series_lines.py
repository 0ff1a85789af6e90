"""Raw text lines of wide CSV files of cumulative counts (one row per line as files arrive).

Line 1 of each file is its header: province, country, lat, lon, then one
``M/d/yy`` date per count column; files may cover different days.  Lines are
split inside Spark (commas outside double quotes), validated against their
own file's header, and either parsed or quarantined with a reason.

The header is attached by joining each line with its file's header row, and
repeated valid lines are removed with a window partitioned by (file, line),
so no step gathers a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.names import entity_name, normalize_name
from epitally.functions.numbers import COUNT_DIGITS
from epitally.functions.text import split_csv_line, strip_one_cr
from epitally.session import table_path

FIRST_COUNT_FIELD = 5  # 1-based position of the first count field
HEADER_DATE_FORMAT = "M/d/yy"


def read_series_lines(spark: SparkSession, tables_dir: str, name: str = "series_lines") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select("file", "line_no", "line")


def classify_lines(raw: DataFrame) -> DataFrame:
    """Data lines with their fields, their header's fields and a rejection reason (null when valid)."""
    lines = raw.select("file", "line_no", strip_one_cr(F.col("line")).alias("line"))
    is_header = F.col("line_no") == 1
    # One row per file, split once; joined back on the file name.  A join
    # (broadcast when the header table is proven small, else a shuffle join
    # that adaptive execution can split for a huge file) keeps a large file
    # from landing in a single task, as a window per file would.
    headers = (lines.filter(is_header).dropDuplicates(["file"])
               .select("file", F.col("line").alias("_header"),
                       split_csv_line(F.col("line")).alias("header_fields")))
    data = (lines.filter(~is_header).join(headers, "file", "left")
            .filter((F.trim(F.col("line")) != "") & ~F.col("line").eqNullSafe(F.col("_header"))))
    data = data.withColumn("fields", split_csv_line(F.col("line")))
    n = F.size("fields")
    counts = F.slice("fields", FIRST_COUNT_FIELD, F.greatest(n - (FIRST_COUNT_FIELD - 1), F.lit(0)))
    counts_ok = F.forall(counts, lambda c: c.rlike(COUNT_DIGITS) & c.try_cast("long").isNotNull())
    reason = (F.when(F.col("_header").isNull() | (n != F.size("header_fields")), F.lit("field_count"))
              .when(~counts_ok, F.lit("bad_count")))
    return data.withColumn("reason", reason)


def quarantined_lines(raw: DataFrame) -> DataFrame:
    return classify_lines(raw).filter(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def valid_lines(raw: DataFrame) -> DataFrame:
    """One row per valid line (repeats in a file counted once, at the first line number).

    Columns: file, line_no, entity, country, dates (array<date>), values (array<bigint>).
    """
    ok = classify_lines(raw).filter(F.col("reason").isNull())
    first = Window.partitionBy("file", "line").orderBy("line_no")
    ok = ok.withColumn("_copy", F.row_number().over(first)).filter(F.col("_copy") == 1)
    n = F.size("fields")
    tail = n - (FIRST_COUNT_FIELD - 1)
    dates = F.transform(F.slice("header_fields", FIRST_COUNT_FIELD, tail),
                        lambda d: F.to_date(F.trim(d), HEADER_DATE_FORMAT))
    values = F.transform(F.slice("fields", FIRST_COUNT_FIELD, tail), lambda c: c.cast("long"))
    province, country = F.get(F.col("fields"), 0), F.get(F.col("fields"), 1)
    return ok.select("file", "line_no",
                     entity_name(province, country).alias("entity"),
                     normalize_name(country).alias("country"),
                     dates.alias("dates"), values.alias("values"))


def lines_long(valid: DataFrame) -> DataFrame:
    zipped = F.arrays_zip(F.col("dates").alias("date"), F.col("values").alias("value"))
    return (valid.select("file", "line_no", "entity", "country", F.explode(zipped).alias("_d"))
            .select("file", "line_no", "entity", "country", "_d.date", "_d.value"))
