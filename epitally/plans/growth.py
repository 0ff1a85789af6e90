"""Waves of growing case numbers, and how well a trend forecasts the next week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.calendar import week_slices
from epitally.operators.trend import EXACT
from epitally.sources.wide_series import SeriesSet, load_series

FIT_DAYS = 28


def growth_waves(series: SeriesSet, least_days: int = 14) -> DataFrame:
    """Longest runs of days on which a place's rolling week total exceeds that of seven days earlier.

    Position 0 holds the starting total, so week totals begin at position 7 and
    comparisons at position 14.  Runs shorter than ``least_days`` are left out.
    """
    positions = F.sequence(F.lit(0), F.lit(len(series.dates) - 1))
    week_total = lambda at: F.when(at >= 7, sum((F.get("daily", at - ago) for ago in range(1, 7)), F.get("daily", at)))
    rising = lambda at: F.coalesce(F.get("totals", at) > F.get("totals", at - 7), F.lit(False))
    # All of a place's days lie in its row, so its runs are found there; only waves become rows.
    runs = F.arrays_zip(F.filter(positions, lambda at: rising(at) & ~rising(at - 1)).alias("first"),
                        F.filter(positions, lambda at: rising(at) & ~rising(at + 1)).alias("last"))
    days = F.col("last") - F.col("first") + 1
    waves = (series.df.withColumn("totals", F.transform(positions, week_total))
             .select("entity", "country", "daily", "totals", F.inline(F.filter(runs, lambda run: run["last"] - run["first"] + 1 >= least_days)))
             .withColumn("totals", F.slice("totals", F.col("first") + 1, days))
             .withColumn("peak_total", F.array_max("totals")))
    date = lambda position: F.element_at(series.date_array(), (position + 1).cast("int"))
    return waves.select(
        "entity", "country", date(F.col("first")).alias("start_date"), date(F.col("last")).alias("end_date"),
        days.cast("long").alias("days"), _total(F.slice("daily", F.col("first") + 1, days)).alias("cases"),
        date(F.col("first") + F.array_position("totals", F.col("peak_total")) - 1).alias("peak_date"), "peak_total",
        (F.col("last") == len(series.dates) - 1).alias("is_open"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def _line_total(fitted: Column) -> Column:
    """The next seven values of the least-squares line through 28 values, negative ones as 0, added up.

    The line's value at x is (261 * sum(y) + m * (2x - 27)) / 7308 with m = 2 * sum(x * y) - 27 * sum(y).  Returned is
    the total's exact dividend, a whole number.
    """
    weighted = F.aggregate(F.sequence(F.lit(0), F.lit(FIT_DAYS - 1)), F.lit(0).cast(EXACT),
                           lambda total, x: (total + (2 * x - 27).cast(EXACT) * F.get(fitted, x).cast(EXACT)).cast(EXACT))
    inputs = F.struct(weighted.alias("m"), (_total(fitted).cast(EXACT) * 261).cast(EXACT).alias("level"))
    ahead = F.array(*(F.lit(2 * x - 27) for x in range(FIT_DAYS, FIT_DAYS + 7)))
    value = lambda line, step: F.greatest((line["level"] + line["m"] * step.cast(EXACT)).cast(EXACT), F.lit(0).cast(EXACT))
    return F.aggregate(
        ahead, F.struct(inputs.alias("line"), F.lit(0).cast(EXACT).alias("sum")),
        lambda state, step: F.struct(state["line"].alias("line"), (state["sum"] + value(state["line"], step)).cast(EXACT).alias("sum")),
        lambda state: state["sum"])


def forecast_backtest(series: SeriesSet) -> DataFrame:
    """For every full week after 28 known days: the trend's forecast, the week before repeated, and the actual cases.

    A forecast uses only the 28 days before its week.  It is one exact division;
    where the dividend passes 2^53, doubles would lose digits and decimals divide.
    """
    weeks = [F.struct(F.lit(year).alias("year"), F.lit(f"W{week}").alias("week"),
                      F.slice("daily", start - FIT_DAYS + 1, FIT_DAYS).alias("fitted"), F.slice("daily", start + 1, 7).alias("actual"))
             for year, week, start, days in week_slices(list(series.dates)) if days == 7 and start > FIT_DAYS]
    if not weeks:
        return series.df.sparkSession.createDataFrame(
            [], "entity string, country string, year int, week string, forecast double, repeated long, actual long")
    rows = series.df.select("entity", "country", F.inline(F.array(*weeks))).withColumn("dividend", _line_total(F.col("fitted")))
    forecast = F.when(F.col("dividend") < 2**53, F.col("dividend").cast("double") / 7308.0).otherwise(
        (F.col("dividend").cast("decimal(30, 10)") / F.lit(7308).cast("decimal(4, 0)")).cast("double"))
    return rows.select("entity", "country", "year", "week", forecast.alias("forecast"),
                       _total(F.slice("fitted", FIT_DAYS - 6, 7)).alias("repeated"), _total(F.col("actual")).alias("actual"))


def place_growth_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's waves of at least two weeks."""
    return growth_waves(load_series(spark, tables_dir))


def weekly_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's forecast from its four-week trend beside what the week brought."""
    return forecast_backtest(load_series(spark, tables_dir))
