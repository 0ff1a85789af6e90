"""One report document per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.ranking import top_k_per_group
from epitally.plans.deaths import with_daily
from epitally.plans.regional import region_lookup_clean
from epitally.plans.series import has_slope, trend_order
from epitally.plans.spread import array_total, latest_month_trends, weekly_new_cases
from epitally.sources.series_lines import read_series_lines, valid_lines
from epitally.sources.wide_series import SeriesSet, load_series


def _new(daily: str) -> F.Column:
    """All daily values but the first, which is the starting total."""
    return array_total(F.slice(daily, 2, F.greatest(F.size(daily) - 1, F.lit(0))))


def country_reports(series: SeriesSet, death_lines: DataFrame, lookup: DataFrame, rising: int = 5) -> DataFrame:
    """Continents, cases, deaths, worst week and the places with the steepest rise this month, per country.

    Countries of either source have a report.  Cases or deaths are null where that source lacks the country.
    """
    cases = series.df.groupBy("country").agg(F.sum(_new("daily")).alias("Cases"))
    deaths = with_daily(death_lines).where(F.col("days") > 0).groupBy("country").agg(F.sum(_new("daily")).alias("Deaths"))
    weeks = weekly_new_cases(series).groupBy("country", "monday").agg(F.sum("cases").alias("cases"))
    earliest_first = F.struct("cases", (-F.unix_date("monday")).alias("earliest"), "monday")
    peaks = weeks.where(F.col("cases") > 0).groupBy("country").agg(F.max(earliest_first).alias("peak")).select("country", F.col("peak.monday").alias("PeakWeek"))
    steepest = top_k_per_group(latest_month_trends(series).where(has_slope() & (F.col("slope") > 0)), ["country"], rising, trend_order())
    places = steepest.groupBy("country").agg(F.array_sort(F.collect_list(F.struct("rank", "entity", "slope"))).alias("places"))
    continents = lookup.groupBy("country").agg(F.array_sort(F.collect_set("continent")).alias("continents"))
    as_places = F.transform("places", lambda one: F.struct(one["entity"].alias("Place"), one["slope"].alias("Slope")))
    return (cases.join(deaths, "country", "full").join(peaks, "country", "left").join(places, "country", "left")
            .join(continents, "country", "left")
            .select(F.col("country").alias("Country"), F.coalesce("continents", F.array().cast("array<string>")).alias("Continents"),
                    "Cases", "Deaths", "PeakWeek",
                    F.coalesce(as_places, F.array().cast("array<struct<Place: string, Slope: double>>")).alias("Rising")))


def country_report_documents(spark: SparkSession, tables_dir: str, rising: int = 5) -> DataFrame:
    """A document for every country: where its epidemic stands and where cases now rise fastest."""
    return country_reports(load_series(spark, tables_dir).checkpointed(), valid_lines(read_series_lines(spark, tables_dir)),
                           region_lookup_clean(spark, tables_dir), rising)
