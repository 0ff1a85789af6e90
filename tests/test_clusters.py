"""Laws of the monthly trend clusters on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from epitally.operators import kmeans as km
from epitally.plans import clusters
from epitally.sources.wide_series import load_series


def _monotone(rows, value="slope"):
    by_month = {}
    for r in rows:
        by_month.setdefault((r.year, r.month), []).append((r[value], r.cluster))
    for pts in by_month.values():
        pts.sort()
        labels = [c for _, c in pts]
        assert labels == sorted(labels)
        assert len(set(labels)) <= 4


def test_fixed_seed_clusters_laws(spark, small_dir):
    series = load_series(spark, small_dir)
    points = clusters.monthly_points(series)
    model = clusters.fixed_seed_model(points)
    labels = km.bounded_labels(model, clusters.MONTH, "slope", clusters.PLACE).collect()
    _monotone(labels)
    cents = km.bounded_centroids(model, clusters.MONTH).collect()
    per_month = {}
    for c in cents:
        per_month[(c.year, c.month)] = per_month.get((c.year, c.month), 0) + c.points
    counts = {}
    for r in labels:
        counts[(r.year, r.month)] = counts.get((r.year, r.month), 0) + 1
    assert per_month == counts
    seeds = model.select("year", "month", "seeds").collect()
    assert all(list(s.seeds) == sorted(s.seeds) for s in seeds)


def test_distributed_loop_agrees_with_bounded_form(spark, small_dir):
    series = load_series(spark, small_dir)
    points = clusters.monthly_points(series).select("year", "month", "entity", "country", "slope")
    model = clusters.fixed_seed_model(points)
    bounded = {(r.year, r.month, r.entity, r.country): r.cluster
               for r in km.bounded_labels(model, clusters.MONTH, "slope", clusters.PLACE).collect()}
    labels, cents = km.lloyd_distributed(points, clusters.MONTH, "slope")
    loop = {(r.year, r.month, r.entity, r.country): r.cluster for r in labels.collect()}
    assert loop == bounded
    a = {(r.year, r.month, r.cluster): r.centroid for r in km.bounded_centroids(model, clusters.MONTH).collect()}
    b = {(r.year, r.month, r.cluster): r.centroid for r in cents.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)


def test_model_clusters_laws(spark, small_dir):
    fixed = clusters.monthly_trend_clusters(spark, small_dir)
    model = clusters.monthly_trend_clusters_model(spark, small_dir)
    keys = ["year", "month", "state", "country"]
    assert sorted(fixed.select(*keys).collect()) == sorted(model.select(*keys).collect())
    series = load_series(spark, small_dir)
    slopes = clusters.monthly_points(series).select("year", "month", F.col("entity").alias("state"),
                                                   "country", "slope")
    _monotone(model.join(slopes, keys).collect())
