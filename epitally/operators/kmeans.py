"""One-dimensional k-means of values within groups (for example, trend slopes per month).

Seeding (deterministic): sort the group's distinct values ascending (n of
them); seed i is the value at 0-based position floor(i*(n-1)/(k-1)).
A Lloyd round assigns every point to the centre with the least absolute
difference, ties to the lowest centre index, and moves each centre to the mean
of its points; a centre without points keeps its value.  After the last round
every point is assigned once more.  Clusters are then numbered from 0 by
ascending centre value (equal centres by index), empty ones included.

Three forms share these rules:

* ``lloyd_bounded``: for groups of bounded size (a top-k per group).  Each
  group's points are gathered into one sorted array and all rounds run inside
  one expression, in parallel across groups, with no driver loop.
* ``lloyd_distributed``: for groups of any size.  Points stay distributed;
  each round is a broadcast join against the small centre table and a
  map-side aggregate, and the centre table is checkpointed every round.
* ``fit_mllib_per_group``: one MLlib ``KMeans`` model per group.

``fit_vectors`` clusters whole arrays instead, with MLlib and several starts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.operators.ranking import rank_within_groups
from epitally.session import checkpointed


def nearest_index(centres: Column, x: Column) -> Column:
    """Index of the centre nearest to x, ties to the lowest index."""
    return F.array_min(F.transform(centres, lambda c, j: F.struct(F.abs(c - x).alias("d"), j.alias("i"))))["i"]


def _seed_position(i: int, n: Column, k: int) -> Column:
    if k == 1:
        return F.lit(0)
    return F.floor((F.lit(i) * (n - 1)) / F.lit(k - 1)).cast("int")


def seeds_from_sorted(distinct_sorted: Column, k: int) -> Column:
    """array<double> of the k seeds picked from an ascending array of distinct values."""
    n = F.size(distinct_sorted)
    return F.array(*[F.get(distinct_sorted, _seed_position(i, n, k)) for i in range(k)])


def lloyd_round(centres: Column, xs: Column) -> Column:
    """One Lloyd round over the points ``xs`` (summed in array order)."""
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n"))
    return F.transform(
        centres,
        lambda c, j: F.aggregate(
            xs, zero,
            lambda acc, x: F.when(nearest_index(centres, x) == j,
                                  F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n"))).otherwise(acc),
            lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]).otherwise(c)))


def cluster_numbers(centres: Column) -> Column:
    """array<int>: for each centre index, its cluster number by ascending value (ties by index)."""
    order = F.array_sort(F.transform(centres, lambda c, j: F.struct(c.alias("c"), j.alias("j"))))
    order_j = F.transform(order, lambda s: s["j"])
    return F.transform(centres, lambda c, j: (F.array_position(order_j, j) - 1).cast("int"))


def lloyd_bounded(df: DataFrame, groups: list[str], value: str, ids: list[str],
                  k: int = 4, rounds: int = 10) -> DataFrame:
    """Per group: seeds, final centres, cluster numbers and the labelled points.

    Returns one row per group with columns ``seeds`` and ``centres`` (by seed
    index), ``numbers`` (cluster number of each index) and ``points``
    (array of struct(value, *ids, cluster)).  Use only when groups are small:
    each group's points are gathered into one array.
    """
    pts = (df.groupBy(*groups)
           .agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), *[F.col(c) for c in ids])))
                .alias("_pts")))
    xs = F.transform("_pts", lambda p: p["v"])

    def finish(cs: Column) -> Column:
        # The final centres are bound once here, so labelling every point does
        # not re-run the rounds (Catalyst would inline a column into the lambda).
        labelled = F.transform(
            "_pts",
            lambda p: F.struct(*[p[f].alias(f) for f in ["v", *ids]],
                               F.get(cluster_numbers(cs), nearest_index(cs, p["v"])).alias("cluster")))
        return F.struct(cs.alias("centres"), cluster_numbers(cs).alias("numbers"), labelled.alias("points"))

    seeds = seeds_from_sorted(F.array_sort(F.array_distinct(xs)), k)
    fit = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), seeds, lambda cs, r: lloyd_round(cs, xs), finish)
    return pts.select(*groups, seeds.alias("seeds"), fit.alias("_fit")).select(
        *groups, "seeds", "_fit.centres", "_fit.numbers", "_fit.points")


def bounded_labels(model: DataFrame, groups: list[str], value: str, ids: list[str]) -> DataFrame:
    return (model.select(*groups, F.explode("points").alias("_p"))
            .select(*groups, F.col("_p.v").alias(value), *[F.col(f"_p.{c}").alias(c) for c in ids],
                    F.col("_p.cluster").cast("int").alias("cluster")))


def bounded_centroids(model: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group and cluster number: final centre value and number of points."""
    exploded = model.select(*groups, "points", F.posexplode("centres").alias("_j", "centroid"),
                            F.col("numbers"))
    return exploded.select(
        *groups,
        F.get(F.col("numbers"), F.col("_j")).cast("int").alias("cluster"),
        "centroid",
        F.size(F.filter("points", lambda p: p["cluster"] == F.get(F.col("numbers"), F.col("_j"))))
        .cast("long").alias("points"))


# -- distributed form -------------------------------------------------------

def distributed_seeds(points: DataFrame, groups: list[str], value: str, k: int) -> DataFrame:
    """(groups, seeds array) from the distinct values of each group, without gathering a group."""
    distinct = points.select(*groups, value).dropDuplicates()
    ranked = rank_within_groups(distinct, groups, [F.col(value).asc()], rank="_r", group_size="_n")
    n_per_group = ranked.select(*groups, "_n").dropDuplicates()
    wanted = n_per_group.select(*groups, F.posexplode(F.array(*[_seed_position(i, F.col("_n"), k) + 1
                                                               for i in range(k)])).alias("_i", "_r"))
    picked = wanted.join(ranked.select(*groups, "_r", F.col(value).alias("_seed")), [*groups, "_r"])
    return (picked.groupBy(*groups)
            .agg(F.array_sort(F.collect_list(F.struct("_i", "_seed"))).alias("_s"))
            .select(*groups, F.transform("_s", lambda s: s["_seed"]).alias("centres")))


def lloyd_distributed(points: DataFrame, groups: list[str], value: str, k: int = 4,
                      rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """(labelled points, centroids) for groups of any size.

    Points are checkpointed once.  There are k centres per group and few
    groups (calendar months), so the driver keeps them between rounds, as
    MLlib's k-means does, and each round is one pass over the points with a
    map-side combined aggregate of k sums and counts per group.
    """
    pts = checkpointed(points)
    centres = checkpointed(distributed_seeds(pts, groups, value, k))
    x = F.col(value)
    def round_sums(current: DataFrame) -> DataFrame:
        assigned = pts.join(F.broadcast(current), groups).withColumn("_j", nearest_index(F.col("centres"), x))
        # One map-side combined aggregate per round: the sum and count of each
        # centre's points, as 2k columns per group.
        stats = []
        for j in range(k):
            mine = F.col("_j") == j
            stats += [F.sum(F.when(mine, x)).alias(f"_s{j}"), F.count(F.when(mine, F.lit(1))).alias(f"_c{j}")]
        return assigned.groupBy(*groups).agg(*stats)

    spark = points.sparkSession
    schema = centres.schema
    state = {tuple(r[g] for g in groups): list(r["centres"]) for r in centres.collect()}
    for _ in range(rounds):
        current = spark.createDataFrame([(*key, cs) for key, cs in state.items()], schema)
        for r in round_sums(current).collect():
            key = tuple(r[g] for g in groups)
            state[key] = [r[f"_s{j}"] / r[f"_c{j}"] if r[f"_c{j}"] else state[key][j] for j in range(k)]
    centres = spark.createDataFrame([(*key, cs) for key, cs in state.items()], schema)
    model = centres.withColumn("numbers", cluster_numbers(F.col("centres")))
    labelled = (pts.join(F.broadcast(model), groups)
                .withColumn("cluster", F.get(F.col("numbers"), nearest_index(F.col("centres"), x)).cast("int"))
                .drop("centres", "numbers"))
    counts = labelled.groupBy(*groups, "cluster").agg(F.count(F.lit(1)).alias("points"))
    cents = (model.select(*groups, F.posexplode("centres").alias("_j", "centroid"), "numbers")
             .select(*groups, F.get(F.col("numbers"), F.col("_j")).cast("int").alias("cluster"), "centroid")
             .join(counts, [*groups, "cluster"], "left")
             .withColumn("points", F.coalesce("points", F.lit(0)).cast("long")))
    return labelled, cents


# -- labelling against given centres -------------------------------------------

def label_by_centres(points: DataFrame, centres: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Label each point with the number of the nearest centre of its group, ties to the lower number.

    ``centres`` has one row per group and cluster number with column
    ``centroid``; it is gathered per group into an array ordered by number
    (k values) and broadcast.
    """
    arrays = (centres.groupBy(*groups)
              .agg(F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_c"))
              .select(*groups, F.transform("_c", lambda c: c["centroid"]).alias("_cs"),
                      F.transform("_c", lambda c: c["cluster"]).alias("_ids")))
    return (points.join(F.broadcast(arrays), groups)
            .withColumn("cluster", F.get(F.col("_ids"), nearest_index(F.col("_cs"), F.col(value))).cast("int"))
            .drop("_cs", "_ids"))


# -- MLlib -----------------------------------------------------------------------

def fit_mllib_per_group(points: DataFrame, groups: list[str], value: str, k: int = 4,
                        max_iter: int = 10, seed: int = 1, parallel_fits: int = 8) -> DataFrame:
    """Fit one MLlib ``KMeans`` per group; return (groups, cluster, centroid), numbered by ascending centre.

    MLlib has no grouped fit, so groups are fitted one after another; use it
    for a modest number of groups (months).  Only the centres, k numbers per
    group, come back to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = points.sparkSession
    feats = points.select(*groups, array_to_vector(F.array(F.col(value).cast("double"))).alias("features"))
    feats = checkpointed(feats)
    keys = [tuple(r) for r in feats.select(*groups).distinct().orderBy(*groups).collect()]

    def fit(key: tuple) -> list[tuple]:
        cond = F.lit(True)
        for g, v in zip(groups, key):
            cond = cond & (F.col(g) == F.lit(v))
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(feats.filter(cond))
        centres = sorted(float(c[0]) for c in model.clusterCenters())
        return [(*key, i, c) for i, c in enumerate(centres)]

    # Each fit is a series of small jobs; submitting the groups from a few
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(keys)))) as pool:
        rows = [row for rows_of_key in pool.map(fit, keys) for row in rows_of_key]
    group_fields = [points.schema[g] for g in groups]
    schema = T.StructType([*group_fields, T.StructField("cluster", T.IntegerType()),
                           T.StructField("centroid", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def fit_vectors(points: DataFrame, value: str, k: int = 4, starts: int = 20, max_iter: int = 200) -> DataFrame:
    """Cluster arrays of doubles of one length: ``points`` with a column ``cluster`` and the cluster's mean ``centre``.

    k-means finds a local optimum, so it runs from several random starts and the
    least sum of squared distances wins.  Equal arrays count as one with a
    weight and share a cluster; there are fewer than ``k`` clusters if fewer
    arrays differ.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    rows = checkpointed(points.groupBy(value).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
                        .withColumn("_features", array_to_vector(value)))
    k = min(k, rows.limit(k).count())
    if k < 2:
        return points.select("*", F.lit(0).alias("cluster"), F.col(value).alias("centre"))

    def fit(seed: int):
        return KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, initMode="random", featuresCol="_features",
                      weightCol="_weight", predictionCol="cluster").fit(rows)

    with ThreadPoolExecutor(max_workers=4) as pool:
        best = min(pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost)
    labelled = checkpointed(best.transform(rows))
    # The mean of the rows that carry a label, whatever centre the last round ended with.
    centres = labelled.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("_features"), F.col("_weight"))).alias("centre"))
    return points.join(labelled.select(value, "cluster").join(centres, "cluster"), value).select(*points.columns, "cluster", "centre")
