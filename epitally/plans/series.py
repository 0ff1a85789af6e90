"""Place series: long form, daily increments, corrections, totals and trends.

All queries start from one ``SeriesSet`` (one row per place with arrays of
cumulative and daily values), built with a single shuffle on the place key.
Per-place results are narrow expressions over the arrays; per-day results are
``posexplode``d from them; groupings by country aggregate map-side first, so a
country holding a large share of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.calendar import month_slices, week_slices
from epitally.operators.deltas import previous_values
from epitally.operators.ranking import rank_within_groups, top_k, top_k_per_group
from epitally.operators.stats import weekly_stats
from epitally.operators.trend import array_slope, trend
from epitally.sources.wide_series import SeriesSet, load_series, read_place_series

# Ranking order of trends: steepest first, ties by entity then country (code points).
def trend_order(*extra: str) -> list[Column]:
    return [F.col("slope").desc(), F.col("entity").asc(), F.col("country").asc(),
            *[F.col(c).asc() for c in extra]]


# -- building blocks -------------------------------------------------------

def increments_long(series: SeriesSet) -> DataFrame:
    return series.long("cumulative", "daily")


def corrections(series: SeriesSet) -> DataFrame:
    df = series.df.withColumn("previous", previous_values(F.col("cumulative")))
    zipped = F.arrays_zip(series.date_array().alias("date"), F.col("previous"), F.col("cumulative").alias("value"))
    return (df.select("entity", "country", F.explode(zipped).alias("_d"))
            .filter(F.col("_d.value") < F.col("_d.previous"))
            .select("entity", "country", "_d.date", "_d.previous", "_d.value"))


def first_case_dates(series: SeriesSet) -> DataFrame:
    idx = F.array_position(F.transform(F.col("daily"), lambda v: v > 0), F.lit(True)).cast("int")
    return series.df.select(
        "entity", "country",
        F.when(idx > 0, F.element_at(series.date_array(), idx)).alias("first_date"),
        F.when(idx > 0, F.element_at("daily", idx)).alias("first_daily"))


def latest_totals(series: SeriesSet) -> DataFrame:
    return series.df.select(
        "entity", "country",
        F.lit(series.dates[-1]).alias("last_date"),
        F.element_at("cumulative", -1).alias("last_value"),
        F.array_max("cumulative").alias("peak_value"),
        F.aggregate("daily", F.lit(0).cast("long"), lambda a, v: a + v).alias("daily_total"))


def series_trends(series: SeriesSet) -> DataFrame:
    return series.df.select("entity", "country", array_slope(F.col("daily")).alias("slope"),
                            F.size("daily").cast("int").alias("days"))


def monthly_trends(series: SeriesSet) -> DataFrame:
    """Slope of each place's daily values within each calendar month of the day axis.

    The month boundaries come from the header, so each month is an array
    slice; the daily values were computed over the whole axis first, so a
    month's first day is measured against the previous month's last day.
    """
    parts = [F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"),
                      F.slice("daily", s + 1, n).alias("_y"))
             for (y, m, s, n) in month_slices(list(series.dates))]
    return (series.df.select("entity", "country", F.inline(F.array(*parts)))
            .select("entity", "country", F.col("year").cast("int"), F.col("month").cast("int"),
                    array_slope(F.col("_y")).alias("slope"), F.size("_y").cast("int").alias("days")))


def period_totals(series: SeriesSet, weekly: bool) -> DataFrame:
    """New cases of each place per ISO week or calendar month, and the number of dates.

    A period's dates follow each other on the day axis, so its total is that of an array slice and no days are grouped.
    """
    if weekly:
        name, slices = "week", [(year, f"W{week}", start, days) for year, week, start, days in week_slices(list(series.dates))]
    else:
        name, slices = "month", month_slices(list(series.dates))
    parts = [F.struct(F.lit(year).alias("year"), F.lit(period).alias(name), F.slice("daily", start + 1, days).alias("_y"))
             for year, period, start, days in slices]
    # Unknown counts are left out; a period of nothing else has no total.
    total = F.aggregate("_y", F.lit(None).cast("long"), lambda sum_, value: F.coalesce(sum_ + value, sum_, value))
    return (series.df.select("entity", "country", F.inline(F.array(*parts)))
            .select("entity", "country", "year", name, total.alias("cases"), F.size("_y").cast("long").alias("days")))


def daily_totals(long: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of daily values and number of series per key and date."""
    return long.groupBy(*keys, "date").agg(F.sum("daily").alias("cases"), F.count(F.lit(1)).alias("series"))


def has_slope(days: str = "days") -> Column:
    """A slope exists exactly when there are two points or more.

    Filtering on the point count rather than on ``slope IS NOT NULL`` keeps
    the pushed-down predicate cheap: Catalyst would otherwise inline the whole
    slope expression into the scan-side filter.
    """
    return F.col(days) >= 2


def top_trends(trends: DataFrame, k: int) -> DataFrame:
    ranked = top_k(trends.filter(has_slope()), k, trend_order())
    return ranked.select("rank", "entity", "country", "slope")


def admitted_series(series_df: DataFrame, top: DataFrame) -> DataFrame:
    """Series whose entity equals the entity of a top place, namesakes in other countries included.

    The top list is bounded by k, so it is broadcast.
    """
    names = F.broadcast(top.select("entity").distinct())
    return series_df.join(names, "entity", "left_semi")


def positioned_trend(daily: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Slope of ``value`` against the 0-based position of the date within each key."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("date")) - 1
    return trend(daily.withColumn("_x", pos), keys, "_x", value)


# -- queries ----------------------------------------------------------------

def wide_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per place and day with its cumulative count."""
    return load_series(spark, tables_dir).long("cumulative").withColumnRenamed("cumulative", "value") \
        .select("entity", "country", "date", "value")


def series_daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored daily new cases per place and day, with the day's position."""
    return increments_long(load_series(spark, tables_dir))


def series_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a place's cumulative count fell below the previous day's."""
    return corrections(load_series(spark, tables_dir))


def series_first_case_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's first day with new cases."""
    return first_case_dates(load_series(spark, tables_dir))


def series_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's last and peak cumulative counts and the sum of its daily counts."""
    return latest_totals(load_series(spark, tables_dir))


def duplicate_series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, compared on all columns as given."""
    raw = read_place_series(spark, tables_dir)
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.col(raw.columns[0]).alias("province"), F.col(raw.columns[1]).alias("country"), "copies"))


def shared_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names found in more than one country."""
    df = load_series(spark, tables_dir).df
    return (df.groupBy("entity").agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .filter(F.size("countries") >= 2))


def series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each place's daily new cases over the whole period."""
    return series_trends(load_series(spark, tables_dir))


def top_trend_places(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k places whose daily new cases rise fastest."""
    return top_trends(series_trend(spark, tables_dir), k)


def top_trend_admitted_series(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Every series admitted by the top-k list, with whether it is itself ranked."""
    series = load_series(spark, tables_dir).checkpointed()
    top = top_trends(series_trends(series), k)
    admitted = admitted_series(series.df.select("entity", "country"), top)
    ranked = F.broadcast(top.select("entity", "country", F.lit(True).alias("_ranked")))
    return (admitted.join(ranked, ["entity", "country"], "left")
            .select("entity", "country", F.coalesce("_ranked", F.lit(False)).alias("in_top")))


def monthly_series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each place's daily new cases within each calendar month."""
    return monthly_trends(load_series(spark, tables_dir))


def monthly_top(trends: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(trends.filter(has_slope()), ["year", "month"], k, trend_order())
    return ranked.select("year", "month", "rank", "entity", "country", "slope")


def monthly_top_trends(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Per calendar month, the k places whose daily new cases rise fastest within it."""
    return monthly_top(monthly_series_trend(spark, tables_dir), k)


def monthly_trend_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place ranked by its monthly trend within each month, without a cut-off."""
    trends = monthly_series_trend(spark, tables_dir).filter(has_slope())
    ranked = rank_within_groups(trends.select("year", "month", "entity", "country", "slope"),
                                ["year", "month"], trend_order(), rank="rank", group_size="ranked")
    return ranked.select("year", "month", "entity", "country", "slope", "rank", "ranked")


def country_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per country and the number of series adding to them."""
    return daily_totals(load_series(spark, tables_dir).long("daily"), ["country"])


def country_trend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by the slope of their total daily new cases."""
    slopes = positioned_trend(country_daily_cases(spark, tables_dir), ["country"], "cases")
    ranked = rank_within_groups(slopes.filter(has_slope()).select("country", "slope"),
                                [], [F.col("slope").desc(), F.col("country").asc()])
    unranked = slopes.filter(~has_slope()).select("country", "slope", F.lit(None).cast("long").alias("rank"))
    return ranked.select("country", "slope", "rank").unionByName(unranked)


def country_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and ISO week: max, min, mean and population deviation of daily new cases."""
    return weekly_stats(country_daily_cases(spark, tables_dir), ["country"], "date", "cases", exact=True)


def place_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per place and ISO week."""
    return period_totals(load_series(spark, tables_dir), weekly=True) \
        .select("entity", "country", "year", "week", "cases", "days")


def place_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per place and calendar month."""
    return period_totals(load_series(spark, tables_dir), weekly=False) \
        .select("entity", "country", "year", "month", "cases", "days")
