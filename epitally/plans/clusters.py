"""Monthly trend clusters.

Points are each month's top-50 places by the slope of their daily new cases
within the month.  ``monthly_trend_clusters`` runs 10 fixed-seed Lloyd rounds
on them (all months at once, one array per month, since a month holds at most
50 points); ``monthly_trend_clusters_model`` fits one MLlib model per month.
``monthly_trend_clusters_all`` clusters every place's monthly slope, with the
distributed loop because a month is then unbounded.  ``epidemic_curve_clusters``
groups places by their whole curve instead of one slope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.calendar import week_slices
from epitally.operators import kmeans as km
from epitally.plans import series as ps
from epitally.plans.regional import region_lookup_clean, with_continent
from epitally.sources.wide_series import SeriesSet, load_series
from epitally.session import checkpointed

MONTH = ["year", "month"]
PLACE = ["entity", "country"]
K = 4
ROUNDS = 10
TOP = 50


# -- building blocks -------------------------------------------------------

def monthly_points(series: SeriesSet, top: int = TOP) -> DataFrame:
    return ps.monthly_top(ps.monthly_trends(series), top)


def fixed_seed_model(points: DataFrame, k: int = K, rounds: int = ROUNDS) -> DataFrame:
    return km.lloyd_bounded(points, MONTH, "slope", PLACE, k=k, rounds=rounds)


def as_cluster_rows(labels: DataFrame) -> DataFrame:
    return labels.select("year", "month", F.col("entity").alias("state"), "country", "cluster")


def fixed_seed_labels(series: SeriesSet, top: int = TOP) -> DataFrame:
    model = fixed_seed_model(monthly_points(series, top))
    return as_cluster_rows(km.bounded_labels(model, MONTH, "slope", PLACE))


def model_centres(series: SeriesSet, seed: int = 1, top: int = TOP) -> tuple[DataFrame, DataFrame]:
    # The points feed every per-month fit and the labelling; write them once.
    points = checkpointed(monthly_points(series, top))
    centres = km.fit_mllib_per_group(points, MONTH, "slope", k=K, max_iter=ROUNDS, seed=seed)
    return points, centres


def model_labels(series: SeriesSet, seed: int = 1, top: int = TOP) -> DataFrame:
    points, centres = model_centres(series, seed, top)
    return as_cluster_rows(km.label_by_centres(points, centres, MONTH, "slope"))


def _pairs(c):
    return c * (c - 1) / 2


def agreement(fixed: DataFrame, fitted: DataFrame) -> DataFrame:
    """Per month: points, points with equal labels, Rand index and adjusted Rand index.

    Pair counts come from the contingency table of the two labellings, so no
    pairs of points are formed.
    """
    keys = [*MONTH, "state", "country"]
    both = fixed.withColumnRenamed("cluster", "a").join(fitted.withColumnRenamed("cluster", "b"), keys)
    cells = both.groupBy(*MONTH, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    rows_a = cells.groupBy(*MONTH, "a").agg(F.sum("n").alias("na"))
    rows_b = cells.groupBy(*MONTH, "b").agg(F.sum("n").alias("nb"))
    per_month = cells.groupBy(*MONTH).agg(
        F.sum("n").alias("points"),
        F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0)).alias("same_label"),
        F.sum(_pairs(F.col("n"))).alias("_sij"))
    sa = rows_a.groupBy(*MONTH).agg(F.sum(_pairs(F.col("na"))).alias("_sa"))
    sb = rows_b.groupBy(*MONTH).agg(F.sum(_pairs(F.col("nb"))).alias("_sb"))
    m = per_month.join(sa, MONTH).join(sb, MONTH)
    total = _pairs(F.col("points"))
    rand = F.when(total > 0, (total + 2 * F.col("_sij") - F.col("_sa") - F.col("_sb")) / total)
    expected = F.when(total > 0, F.col("_sa") * F.col("_sb") / total)
    top = (F.col("_sa") + F.col("_sb")) / 2
    ari = F.when((total > 0) & (top != expected), (F.col("_sij") - expected) / (top - expected))
    return m.select(*MONTH, F.col("points").cast("long"), F.col("same_label").cast("long"),
                    rand.alias("rand_index"), ari.alias("adjusted_rand_index"))


def epidemic_curves(series: SeriesSet) -> DataFrame:
    """Each place's cases and the share of them in every ISO week; places without cases have no curve.

    The first day is left out, as it holds the starting total.
    """
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)
    weeks = [total(F.slice("new", start + 1, days)) for _, _, start, days in week_slices(list(series.dates[1:]))]
    days = series.df.select(*PLACE, F.slice("daily", 2, max(len(series.dates) - 1, 0)).alias("new"))
    sums = days.select(*PLACE, total(F.col("new")).alias("cases"), F.array(*weeks).alias("weeks")).where("cases > 0")
    return sums.select(*PLACE, "cases", F.transform("weeks", lambda week: week.cast("double") / F.col("cases").cast("double")).alias("curve"))


def curve_clusters(series: SeriesSet, k: int = K) -> DataFrame:
    """Places grouped by the shape of their curve; clusters are numbered by their mean curve's average week."""
    labelled = km.fit_vectors(checkpointed(epidemic_curves(series)), "curve", k)
    add = lambda total, value: total + value
    middle = F.aggregate(F.transform("centre", lambda share, week: share * week), F.lit(0.0), add)
    # There are k rows to number.
    order = Window.orderBy(middle, "centre")
    numbers = labelled.select("cluster", "centre").distinct().select("cluster", (F.row_number().over(order) - 1).alias("number"))
    distance = F.sqrt(F.aggregate(F.zip_with("curve", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), add))
    return labelled.join(numbers, "cluster").select(*PLACE, "cases", F.col("number").cast("int").alias("cluster"), distance.alias("distance"))


# -- queries ----------------------------------------------------------------

def monthly_trend_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four starting centres of each month's top-50 clustering."""
    model = fixed_seed_model(monthly_points(load_series(spark, tables_dir)))
    return (model.select(*MONTH, F.posexplode("seeds").alias("seed_index", "seed"))
            .select(*MONTH, F.col("seed_index").cast("int"), "seed"))


def monthly_trend_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres of each month's top-50 clustering, numbered by value, with their sizes."""
    model = fixed_seed_model(monthly_points(load_series(spark, tables_dir)))
    return km.bounded_centroids(model, MONTH)


def monthly_trend_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's 50 steepest places in 4 clusters of slope after 10 Lloyd rounds."""
    return fixed_seed_labels(load_series(spark, tables_dir))


def monthly_trend_clusters_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's monthly slope clustered per month with the same rules, without the top-50 cut."""
    trends = ps.monthly_trends(load_series(spark, tables_dir)).filter(ps.has_slope())
    labels, _ = km.lloyd_distributed(trends.select(*MONTH, *PLACE, "slope"), MONTH, "slope", k=K, rounds=ROUNDS)
    return labels.select(*MONTH, "entity", "country", "cluster")


def assign_trend_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's monthly slope labelled with the nearest final top-50 centre of its month."""
    series = load_series(spark, tables_dir).checkpointed()
    centres = km.bounded_centroids(fixed_seed_model(monthly_points(series)), MONTH)
    trends = ps.monthly_trends(series).filter(ps.has_slope()).select(*PLACE, *MONTH, "slope")
    return km.label_by_centres(trends, centres, MONTH, "slope").select(*PLACE, *MONTH, "slope", "cluster")


def monthly_trend_clusters_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-50 monthly points labelled by one fitted MLlib k-means model per month."""
    return model_labels(load_series(spark, tables_dir))


def monthly_model_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of the per-month MLlib models, numbered by ascending value."""
    _, centres = model_centres(load_series(spark, tables_dir))
    return centres


def trend_cluster_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the fixed-seed and the fitted-model clusterings agree, per month."""
    series = load_series(spark, tables_dir).checkpointed()
    return agreement(fixed_seed_labels(series), model_labels(series))


def cluster_continent_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and cluster of the top-50 clustering, the number of places in each continent."""
    labels = fixed_seed_labels(load_series(spark, tables_dir))
    matched = with_continent(labels, region_lookup_clean(spark, tables_dir), how="left")
    return (matched.groupBy(*MONTH, "cluster", "continent").agg(F.count(F.lit(1)).alias("places"))
            .select(*MONTH, "cluster", "continent", "places"))


def epidemic_curve_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All places in four clusters by the shape of their whole epidemic curve."""
    return curve_clusters(load_series(spark, tables_dir))
