"""Continent results: lookup cleaning, matching, daily totals, trends and weekly statistics.

The lookup is a small dimension table; Spark chooses by its size whether to
broadcast it or to shuffle.  The top-trend list is bounded by k and
always broadcast.  Continent daily totals aggregate map-side first, so the
explode to one row per place and day never reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.ranking import top_k_per_group
from epitally.operators.stats import weekly_stats
from epitally.plans import series as ps
from epitally.session import checkpointed
from epitally.sources.lookup import clean_lookup, read_lookup
from epitally.sources.wide_series import SeriesSet, load_series


# -- building blocks -------------------------------------------------------

def with_continent(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the continent of each row's (normalised) country.

    A country listed under two continents yields a row for each; ``how='left'``
    keeps unmatched rows with a null continent.
    """
    return df.join(lookup, "country", how)


def regional_stats(series: SeriesSet, lookup: DataFrame, top: int = 100, exact: bool = False) -> DataFrame:
    """Weekly statistics of each continent's daily totals over the series admitted by the top list."""
    trends = ps.series_trends(series)
    leaders = ps.top_trends(trends, top)
    admitted = ps.admitted_series(series.df.select("entity", "country", "daily"), leaders)
    matched = with_continent(admitted, lookup).select("continent", "daily")
    totals = ps.daily_totals(SeriesSet(matched, series.dates).long_with("continent", "daily"), ["continent"])
    return weekly_stats(totals, ["continent"], "date", "cases", exact=exact)


def continent_totals(series: SeriesSet, lookup: DataFrame) -> DataFrame:
    matched = with_continent(series.df.select("entity", "country", "daily"), lookup).select("continent", "daily")
    return ps.daily_totals(SeriesSet(matched, series.dates).long_with("continent", "daily"), ["continent"])


def nearest_names(names: DataFrame, known: DataFrame, run: int = 3) -> DataFrame:
    """The known name with the least edit distance to each name, ties to the first in code-point order.

    Both inputs have one column ``name`` of distinct values.  Names that share
    ``run`` characters in a row give a first distance.  A nearer name cannot
    differ by more than that in length, so only such lengths are compared.
    Returns ``name``, ``nearest`` and ``distance``, null if nothing is known.
    """
    def runs(df: DataFrame, name: str) -> DataFrame:
        starts = F.sequence(F.lit(1), F.greatest(F.length("name") - run + 1, F.lit(1)))
        cut = F.array_distinct(F.transform(starts, lambda i: F.substring("name", i, F.lit(run))))
        return df.withColumn("run", F.explode(cut)).withColumnRenamed("name", name)

    near = (runs(names, "name").join(runs(known, "other"), "run").select("name", "other").distinct()
            .groupBy("name").agg(F.min(F.levenshtein("name", "other")).alias("bound")))
    # Any known name is at most as far as the longer of the two is long.
    shortest = known.agg(F.min(F.length("name")).alias("shortest"))
    bounded = names.join(near, "name", "left").join(F.broadcast(shortest)).select("name", F.coalesce(
        "bound", F.greatest(F.length("name"), "shortest"), F.lit(0)).alias("bound"))
    lengths = F.sequence(F.length("name") - F.col("bound"), F.length("name") + F.col("bound"))
    compared = (bounded.withColumn("length", F.explode(lengths))
                .join(known.select(F.col("name").alias("nearest"), F.length("name").alias("length")), "length")
                .groupBy("name").agg(F.min(F.struct(F.levenshtein("name", "nearest").alias("distance"), "nearest")).alias("best")))
    return names.join(compared, "name", "left").select("name", "best.nearest", "best.distance")


# -- queries ----------------------------------------------------------------

def region_lookup_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup with normalised names and exact repeats removed."""
    return clean_lookup(read_lookup(spark, tables_dir))


def region_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries that the lookup assigns to more than one continent."""
    clean = region_lookup_clean(spark, tables_dir)
    return (clean.groupBy("country").agg(F.array_sort(F.collect_set("continent")).alias("continents"))
            .filter(F.size("continents") >= 2))


def unmatched_series_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series countries without a lookup entry, with their number of places."""
    series = load_series(spark, tables_dir)
    countries = region_lookup_clean(spark, tables_dir).select("country").distinct()
    return (series.df.join(countries, "country", "left_anti")
            .groupBy("country").agg(F.count_distinct("entity").alias("series")))


def continent_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per continent over all places whose country is in the lookup."""
    return continent_totals(load_series(spark, tables_dir), region_lookup_clean(spark, tables_dir))


def continent_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each continent's daily totals within each calendar month."""
    daily = (continent_daily_cases(spark, tables_dir)
             .withColumn("year", F.year("date").cast("int")).withColumn("month", F.month("date").cast("int")))
    return ps.positioned_trend(daily, ["continent", "year", "month"], "cases")


def continent_weekly_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated weekly statistics of continent daily totals over all matched places."""
    return weekly_stats(continent_daily_cases(spark, tables_dir), ["continent"], "date", "cases")


def regional_weekly_stats(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Weekly max, min, truncated mean and deviation of continent totals over the top-trend places."""
    # The series feed both the ranking and the admitted totals; writing them
    # once is cheaper than aggregating the raw rows twice.
    series = load_series(spark, tables_dir).checkpointed()
    return regional_stats(series, region_lookup_clean(spark, tables_dir), top)


def regional_weekly_stats_exact(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """As regional_weekly_stats with the exact mean and the population deviation."""
    series = load_series(spark, tables_dir).checkpointed()
    return regional_stats(series, region_lookup_clean(spark, tables_dir), top, exact=True)


def top_trends_per_continent(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each continent, the k places whose daily new cases rise fastest."""
    trends = ps.series_trend(spark, tables_dir).filter(ps.has_slope())
    matched = with_continent(trends, region_lookup_clean(spark, tables_dir))
    ranked = top_k_per_group(matched, ["continent"], k, ps.trend_order())
    return ranked.select("continent", "rank", "entity", "country", "slope")


def country_match_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country that the lookup misses: the most similar lookup country and the cases that go missing."""
    series = load_series(spark, tables_dir).checkpointed()
    lookup = region_lookup_clean(spark, tables_dir)
    total = F.aggregate("daily", F.lit(0).cast("long"), lambda total, value: total + value)
    missed = checkpointed(series.df.join(lookup.select("country").distinct(), "country", "left_anti")
                          .groupBy("country").agg(F.count_distinct("entity").alias("series"), F.sum(total).alias("cases")))
    known = lookup.groupBy("country").agg(F.array_sort(F.collect_set("continent")).alias("continents"))
    found = nearest_names(missed.select(F.col("country").alias("name")), known.select(F.col("country").alias("name")))
    return (missed.join(found.withColumnRenamed("name", "country"), "country")
            .join(known.withColumnRenamed("country", "nearest"), "nearest", "left")
            .select("country", F.col("nearest").alias("suggestion"), "distance", "continents", "series", "cases"))
