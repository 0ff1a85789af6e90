"""Wide cumulative series: one row per place, one column per day.

The day axis is read from the header (the column names), whatever its length.
A table becomes a ``SeriesSet``: one row per normalised (entity, country) with
the array of cumulative counts over the header's days and the array of floored
daily increments.  Building it takes two map-side combined aggregates: exact
copies of raw rows are removed, then distinct raw rows that normalise to the
same place are added day by day, ending partitioned by (entity, country).
Everything per place after that (trends,
monthly slopes, first dates, totals) is a narrow expression over the arrays,
and long outputs are produced with ``posexplode``, which keeps that
partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.calendar import day_column_date
from epitally.functions.names import entity_name, normalize_name
from epitally.session import checkpointed, table_path

# Position of the first day column; before it come province, country, lat and lon.
FIRST_DAY_COLUMN = 4


@dataclass(frozen=True)
class SeriesSet:
    """Per-place series over one shared day axis.

    ``df`` has columns entity, country, cumulative (array<bigint>) and daily
    (array<bigint>); element i belongs to ``dates[i]``.
    """

    df: DataFrame
    dates: tuple[dt.date, ...]

    def checkpointed(self) -> "SeriesSet":
        """The same set written to the checkpoint folder, for jobs that read it several times."""
        return SeriesSet(checkpointed(self.df), self.dates)

    def date_array(self) -> Column:
        # One SQL expression rather than one literal per day keeps plan building cheap.
        return F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in self.dates) + ")")

    def long(self, *arrays: str) -> DataFrame:
        """One row per place and day: entity, country, date, position and the chosen arrays."""
        return self.long_with("entity", "country", *arrays, keys=("entity", "country"))

    def long_with(self, *columns: str, keys: tuple[str, ...] | None = None) -> DataFrame:
        """Explode the day axis.  ``keys`` are carried; the other columns are arrays over the days.

        Without ``keys`` the first column is the key and the rest are arrays.
        """
        keys = tuple(keys) if keys is not None else columns[:1]
        arrays = [c for c in columns if c not in keys]
        zipped = F.arrays_zip(self.date_array().alias("date"), *[F.col(a) for a in arrays])
        return (self.df.select(*keys, F.posexplode(zipped).alias("position", "_d"))
                .select(*keys, F.col("_d.date").alias("date"),
                        F.col("position").cast("int").alias("position"),
                        *[F.col(f"_d.{a}").alias(a) for a in arrays]))


def read_place_series(spark: SparkSession, tables_dir: str, name: str = "place_series") -> DataFrame:
    """The raw wide table."""
    return spark.read.parquet(table_path(tables_dir, name))


def day_columns(raw: DataFrame) -> list[str]:
    """The day columns: every column after the first four."""
    return raw.columns[FIRST_DAY_COLUMN:]


def series_set(raw: DataFrame) -> SeriesSet:
    """Deduplicate, normalise and add up raw wide rows into one series per place."""
    days = sorted(day_columns(raw), key=day_column_date)
    dates = tuple(day_column_date(c) for c in days)
    province, country = raw.columns[0], raw.columns[1]
    # Country is never null in a valid feed; stating the null filters here makes
    # every use of the set carry the same plan, so joins that infer them do not
    # change the plan and Spark can reuse the shuffle between branches.
    keyed = (raw.withColumn("_entity", entity_name(province, country))
             .withColumn("_country", normalize_name(country))
             .filter(F.col("_entity").isNotNull() & F.col("_country").isNotNull()))
    # Exact copies are removed by an aggregate with a map-side partial step,
    # so even a group of copies holding a large share of all rows collapses
    # before the shuffle; the day-by-day sum per place is a second map-side
    # combined aggregate, whose partitioning on the place key then serves
    # every per-place step downstream.
    summed = (keyed.dropDuplicates(keyed.columns)
              .groupBy("_entity", "_country")
              .agg({c: "sum" for c in days}))
    # The wide expressions are written as SQL text, one call each, because a
    # Column object per day costs a round trip to the JVM per day.
    sums = [_quote(f"sum({c})") for c in days]
    daily = [sums[0]] + [f"greatest({cur} - {prev}, 0)" for prev, cur in zip(sums, sums[1:])] if sums else []
    df = summed.selectExpr("_entity AS entity", "_country AS country",
                           f"CAST(array({', '.join(sums)}) AS array<bigint>) AS cumulative",
                           f"CAST(array({', '.join(daily)}) AS array<bigint>) AS daily")
    return SeriesSet(df, dates)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def load_series(spark: SparkSession, tables_dir: str) -> SeriesSet:
    return series_set(read_place_series(spark, tables_dir))


def read_wide_csv(spark: SparkSession, path: str, date_format: str = "M/d/yy") -> DataFrame:
    """A wide CSV file (province, country, lat, lon, then one column per date) as a raw table.

    Header cells from the fifth on are dates in ``date_format``; they are
    renamed to ``d_yyyy_MM_dd``.  Cells are cast strictly: a count that is not
    an integer fails the job.  Copies of the header line are dropped, and a
    doubled quote in a quoted cell is one quote.  Files below ``path`` must have
    the same header, or the job fails; read others by themselves.
    """
    text = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("enforceSchema", False).csv(path))
    cols = text.columns
    text = text.filter(~F.col(f"`{cols[-1]}`").eqNullSafe(cols[-1]))
    renamed = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(cols[:FIRST_DAY_COLUMN])]
    out = []
    for c in cols[FIRST_DAY_COLUMN:]:
        d = dt.datetime.strptime(c.strip(), _python_format(date_format)).date()
        cell = F.col(f"`{c}`")
        value = cell.try_cast("long")
        # Strict whatever the session's ANSI setting: a cell that is not an integer fails the job.
        strict = F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"not an integer count in column {c}: "),
                                                               F.coalesce(cell, F.lit("null"))))
                        ).otherwise(value)
        out.append(strict.cast("long").alias(f"d_{d:%Y_%m_%d}"))
    base = text.select(*renamed, *out)
    return base.toDF("province", "country", "lat", "lon", *base.columns[FIRST_DAY_COLUMN:])


def _python_format(spark_format: str) -> str:
    mapping = {"M/d/yy": "%m/%d/%y", "M/d/yyyy": "%m/%d/%Y", "yyyy-MM-dd": "%Y-%m-%d"}
    if spark_format not in mapping:
        raise ValueError(f"unsupported header date format {spark_format!r}")
    return mapping[spark_format]
