"""Cumulative death files received as raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.deltas import clamped_increments
from epitally.operators.ranking import top_k
from epitally.operators.stats import weekly_stats
from epitally.operators.trend import EXACT, array_slope
from epitally.plans import series as ps
from epitally.plans.regional import region_lookup_clean, with_continent
from epitally.sources import series_lines as sl
from epitally.sources.wide_series import load_series


def with_daily(valid: DataFrame) -> DataFrame:
    """Each valid line with its floored daily values over its own file's dates."""
    return valid.withColumn("daily", clamped_increments(F.col("values"))).withColumn("days", F.size("daily"))


def line_trends(lines: DataFrame) -> DataFrame:
    return lines.select("file", "line_no", "entity", "country",
                        array_slope(F.col("daily")).alias("slope"), F.col("days").cast("int").alias("days"))


def death_stats(valid: DataFrame, lookup: DataFrame, top: int = 100) -> DataFrame:
    """Weekly continent statistics of the lines admitted by the top-trend list of lines."""
    lines = with_daily(valid)
    trends = line_trends(lines)
    leaders = top_k(trends.filter(ps.has_slope()), top, ps.trend_order("file", "line_no"))
    admitted = lines.join(F.broadcast(leaders.select("entity").distinct()), "entity", "left_semi")
    matched = with_continent(admitted, lookup)
    zipped = F.arrays_zip(F.col("dates").alias("date"), F.col("daily").alias("daily"))
    long = matched.select("continent", F.explode(zipped).alias("_d")).select("continent", "_d.date", "_d.daily")
    totals = long.groupBy("continent", "date").agg(F.sum("daily").alias("total"))
    return weekly_stats(totals, ["continent"], "date", "total")


def case_death_lags(cases: DataFrame, deaths: DataFrame, most_days: int = 28) -> DataFrame:
    """How deaths follow the cases of 0 to ``most_days`` days earlier, per country and delay.

    Both inputs have one row per ``country`` and ``date``.  Each day of deaths is
    joined to all of its earlier case days at once.  The correlation is null
    where either side does not vary, the fatality where there are no cases.
    """
    exact = lambda column: F.col(column).cast(EXACT)
    pairs = (deaths.select("country", F.col("deaths").alias("y"), "date", F.explode(F.sequence(F.lit(0), F.lit(most_days))).alias("lag"))
             .withColumn("date", F.date_sub("date", F.col("lag")))
             .join(cases.select("country", "date", F.col("cases").alias("x")), ["country", "date"]))
    sums = pairs.groupBy("country", "lag").agg(
        F.count(F.lit(1)).alias("days"), F.sum("y").alias("deaths"), F.sum("x").alias("cases"),
        F.sum((exact("x") * exact("x")).cast(EXACT)).alias("xx"), F.sum((exact("y") * exact("y")).cast(EXACT)).alias("yy"),
        F.sum((exact("x") * exact("y")).cast(EXACT)).alias("xy"))
    spread = lambda squares, a, b: (exact("days") * exact(squares) - exact(a) * exact(b)).cast("double")
    both = spread("xx", "cases", "cases") * spread("yy", "deaths", "deaths")
    return sums.select(
        "country", "lag", "days", "deaths", "cases",
        F.when(F.col("cases") != 0, F.col("deaths").cast("double") / F.col("cases").cast("double")).alias("fatality"),
        F.when(both != 0, spread("xy", "cases", "deaths") / F.sqrt(both)).alias("correlation"))


def series_lines_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid data lines of the death files, one row per line and header date."""
    return sl.lines_long(sl.valid_lines(sl.read_series_lines(spark, tables_dir)))


def series_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot be read, with the reason."""
    return sl.quarantined_lines(sl.read_series_lines(spark, tables_dir))


def regional_weekly_death_stats(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The weekly continent statistics of the top-trend places, computed on the death files."""
    valid = sl.valid_lines(sl.read_series_lines(spark, tables_dir))
    return death_stats(valid, region_lookup_clean(spark, tables_dir), top)


def series_lines_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each valid death-file line's floored daily values against position."""
    return line_trends(with_daily(sl.valid_lines(sl.read_series_lines(spark, tables_dir))))


def country_case_death_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and fatality of each country's daily deaths against earlier daily cases.

    The first value of a series is its starting total, so it counts for neither.
    """
    cases = (load_series(spark, tables_dir).long("daily").where("position > 0")
             .groupBy("country", "date").agg(F.sum("daily").alias("cases")))
    lines = with_daily(sl.valid_lines(sl.read_series_lines(spark, tables_dir)))
    days = lines.select("country", F.posexplode(F.arrays_zip("dates", "daily")).alias("position", "day")).where("position > 0")
    deaths = days.groupBy("country", F.col("day.dates").alias("date")).agg(F.sum("day.daily").alias("deaths"))
    return case_death_lags(cases, deaths)
