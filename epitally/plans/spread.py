"""How cases spread: over the places of a continent, from person to person, and around a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.calendar import month_slices, week_slices
from epitally.functions.names import entity_name, normalize_name
from epitally.operators.neighbours import nearest
from epitally.operators.trend import EXACT, array_slope
from epitally.plans.regional import region_lookup_clean, with_continent
from epitally.sources.wide_series import SeriesSet, load_series, read_place_series

#: Share of all infections passed on 1, 2, ... days after one's own, in hundredths.
INFECTIOUSNESS = (5, 15, 20, 20, 15, 10, 7, 4, 3, 1)


def array_total(values: Column) -> Column:
    """The sum of an array of integers; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def weekly_new_cases(series: SeriesSet) -> DataFrame:
    """New cases per place and ISO week.  The first day holds the starting total, so it is left out."""
    weeks = []
    for year, week, start, days in week_slices(list(series.dates)):
        first = max(start, 1)
        if first < start + days:
            weeks.append(F.struct(F.lit(year).alias("year"), F.lit(f"W{week}").alias("week"),
                                  F.date_trunc("week", F.lit(series.dates[start])).cast("date").alias("monday"),
                                  array_total(F.slice("daily", first + 1, start + days - first)).alias("cases")))
    if not weeks:
        return series.df.sparkSession.createDataFrame(
            [], "entity string, country string, year int, week string, monday date, cases long")
    return series.df.select("entity", "country", F.inline(F.array(*weeks)))


def concentration(places: DataFrame, keys: list[str]) -> DataFrame:
    """How few of a group's places add up to half and to nine tenths of its ``cases``.

    Places with equal counts are first counted together.  Distinct counts add up to at
    least half their number squared, so even a group of very many places has
    few of them, and the running total over a group stays small.
    """
    counts = places.groupBy(*keys, "cases").agg(F.count(F.lit(1)).alias("tied"))
    group = Window.partitionBy(*keys)
    above = group.orderBy(F.col("cases").desc()).rowsBetween(Window.unboundedPreceding, -1)
    exact = lambda column: F.col(column).cast(EXACT)
    held = (exact("cases") * exact("tied")).cast(EXACT)
    running = (counts.withColumn("held", held)
               .withColumn("total", F.sum("held").over(group).cast(EXACT))
               .withColumn("held_above", F.coalesce(F.sum("held").over(above), F.lit(0)).cast(EXACT))
               .withColumn("places_above", F.coalesce(F.sum("tied").over(above), F.lit(0))))

    def least(tenths: int) -> Column:
        """Places needed for so many tenths; only the count that crosses the mark gives a number."""
        short = (exact("total") * tenths - exact("held_above") * 10).cast(EXACT)
        crosses = (short > 0) & (short <= (exact("held") * 10).cast(EXACT))
        each = (exact("cases") * 10).cast(EXACT)
        needed = F.when(crosses, F.call_function("div", (short + each - 1).cast(EXACT), each))
        return F.coalesce(F.max(F.col("places_above") + needed), F.lit(0).cast("long"))

    return running.groupBy(*keys).agg(
        F.sum("held").cast("long").alias("cases"), F.sum(F.when(F.col("cases") > 0, F.col("tied")).otherwise(0)).alias("places"),
        least(5).alias("half_places"), least(9).alias("most_places"))


def reproduction_numbers(cases: DataFrame, days: int = 7, infectiousness: tuple[int, ...] = INFECTIOUSNESS) -> DataFrame:
    """How many people each infected person infects, per ``country`` and ``date``.

    New cases of the last ``days`` days are held against the pressure of
    infection on those days: earlier cases weighted by how infectious they still are.
    A prior with mean and deviation 5 steadies small numbers.  Dates without a full
    history are left out.
    """
    history = days + len(infectiousness) - 1
    country = Window.partitionBy("country").orderBy("date")
    recent = lambda ago: F.sum("cases").over(country.rowsBetween(1 - days - ago, -ago))
    pressure = sum((recent(ago) * weight for ago, weight in enumerate(infectiousness, 1)), F.lit(0))
    known = (cases.withColumn("recent", recent(0)).withColumn("pressure", pressure)
             .withColumn("oldest", F.lag("date", history).over(country))
             .where(F.col("oldest") == F.date_sub("date", history)))
    # The weights are hundredths, so both sides are whole numbers until the one division.
    base = (F.col("pressure") + 20).cast("double")
    return known.select("country", "date", F.col("recent").alias("cases"),
                        (((F.col("recent") + 1) * 100).cast("double") / base).alias("reproduction"),
                        (F.sqrt((F.col("recent") + 1).cast("double")) * 100 / base).alias("deviation"))


def latest_month_trends(series: SeriesSet) -> DataFrame:
    """Slope of each place's daily new cases within the last calendar month of the day axis."""
    *_, start, days = month_slices(list(series.dates))[-1]
    return series.df.select("entity", "country", array_slope(F.slice("daily", start + 1, days)).alias("slope"),
                            F.lit(days).alias("days"))


def place_locations(raw: DataFrame) -> DataFrame:
    """Latitude and longitude of each place; unusable ones are left out, and of several the least counts."""
    province, country = raw.columns[:2]
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    usable = (F.abs("lat") <= 90) & (F.abs("lon") <= 180) & ((F.col("lat") != 0) | (F.col("lon") != 0))
    return (raw.where(usable).groupBy(entity_name(province, country).alias("entity"), normalize_name(country).alias("country"))
            .agg(F.min(F.struct("lat", lon.alias("lon"))).alias("at")).select("entity", "country", "at.lat", "at.lon"))


def hotspots(trends: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """Places whose cases rise faster than in each of the ``k`` places nearest to them.

    ``trends`` has ``entity``, ``country``, ``slope`` and the number of ``days`` behind it, the
    same for all.  Places without a location or a slope count nowhere.
    """
    # There are as many locations as places, so they are merged and not broadcast.
    located = trends.where(F.col("days") >= 2).join(locations.hint("merge"), ["entity", "country"])
    near = nearest(located, ["entity", "country"], ["slope", "days"], k)
    # Slopes over the same days are whole numbers over one divisor, so their mean is one exact division.
    squared = F.col("days").cast("long") * F.col("days")
    divisor = (squared * (squared - 1) / 12).cast("double")
    total = F.aggregate("neighbours", F.lit(0).cast(EXACT),
                        lambda sum_, one: (sum_ + F.round(one["slope"] * divisor).cast(EXACT)).cast(EXACT))
    number = F.size("neighbours")
    return near.where(number > 0).select(
        "entity", "country", "slope", number.alias("neighbours"),
        (total.cast("double") / (divisor * number)).alias("neighbour_slope"),
        (F.element_at("neighbours", -1)["millimetres"] / 1e6).alias("radius_km"),
        (F.col("slope") > F.array_max(F.transform("neighbours", lambda one: one["slope"]))).alias("is_hotspot"))


# -- queries ----------------------------------------------------------------

def continent_case_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent and week: how few places account for half and for nine tenths of the new cases."""
    weekly = with_continent(weekly_new_cases(load_series(spark, tables_dir)), region_lookup_clean(spark, tables_dir))
    return concentration(weekly, ["continent", "year", "week"])


def country_reproduction_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day: how many people each infected person goes on to infect."""
    return reproduction_numbers(load_series(spark, tables_dir).long("daily").where("position > 0")
                                .groupBy("country", "date").agg(F.sum("daily").alias("cases")))


def local_trend_hotspots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Places where cases rise faster this month than in each of the places around them."""
    return hotspots(latest_month_trends(load_series(spark, tables_dir)), place_locations(read_place_series(spark, tables_dir)), k)
