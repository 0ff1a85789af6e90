"""The nearest places on the globe.

Comparing every place with every other would grow with the square of their
number.  Instead the globe lies in a cube that is halved again and again.
The places in the smallest cell that holds enough of them bound how far the nearest
can be, and only cells within that distance are searched.  Levels end where no cell holds enough.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.session import checkpointed

EARTH_RADIUS_MM = 6_371_000_000
_DEPTH = 20  # The smallest cells are about 12 metres wide.


def distance_mm(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in whole millimetres between points in degrees."""
    half_sine = lambda a, b: F.sin(F.radians(a - b) / 2)
    part = (half_sine(lat, other_lat) * half_sine(lat, other_lat)
            + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon) * half_sine(lon, other_lon))
    return F.round(F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS_MM)).cast("long")


def _positioned(points: DataFrame) -> DataFrame:
    """Each point with its place along the three sides of the cube, from 0 to 2."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"at_x": F.cos(lat) * F.cos(lon) + 1, "at_y": F.cos(lat) * F.sin(lon) + 1, "at_z": F.sin(lat) + 1})


def _cells(points: DataFrame, levels: list[int]) -> DataFrame:
    """Each point once for every one of the ``levels``, with the cell that holds it there."""
    side = F.pow(F.lit(2.0), F.col("level") - 1)
    cell = lambda axis: F.least(F.floor(F.col(f"at_{axis}") * side), (side * 2 - 1).cast("long"))
    return (_positioned(points).withColumn("level", F.explode(F.lit(levels)))
            .select(*points.columns, "level", *(cell(axis).alias(axis) for axis in "xyz")))


def _deepest_full(points: DataFrame, k: int) -> int:
    """The last level with a cell that holds more than ``k`` points, or 0.

    A cell's parent holds no fewer, so the levels are halved to find it.
    """
    none_full = lambda level: _cells(points, [level]).groupBy("x", "y", "z").count().where(F.col("count") > k).isEmpty()
    return bisect_left(range(1, _DEPTH + 1), True, key=none_full)


def _cells_within(points: DataFrame) -> DataFrame:
    """Each point once for every cell of its level that is no farther than ``bound`` millimetres."""
    side = F.pow(F.lit(2.0), 1 - F.col("level"))
    # The straight line through the globe, a little longer for rounding.
    reach = 2 * F.sin(F.col("bound") / (2 * EARTH_RADIUS_MM)) + 1e-9
    out = _positioned(points).withColumns({"side": side, "reach": reach * reach, "apart": F.lit(0.0)})
    for axis in "xyz":
        start, at = F.col(axis) * F.col("side"), F.col(f"at_{axis}")
        gap = F.greatest(start - at, at - start - F.col("side"), F.lit(0.0))
        out = (out.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2)))).withColumn(axis, F.col(axis) + F.col("step"))
               .withColumn("apart", F.col("apart") + gap * gap).where(F.col("apart") <= F.col("reach")))
    return out.select(*points.columns)


def nearest(places: DataFrame, names: list[str], carry: list[str], k: int) -> DataFrame:
    """Each place with its ``k`` nearest others in the array ``neighbours``, nearest first.

    ``places`` has ``lat`` and ``lon`` in degrees and is told apart by ``names``, which also
    settle ties in distance.  A neighbour holds ``millimetres``, its names and the
    columns to ``carry``.  At one location only the first ``k + 1`` by name can be
    anyone's nearest, so a crowded location costs no more than others.

    The search compares numbered locations and knows nothing of the places there.  Their names and
    carried columns join the nearest locations at the end, and so aren't sent along with every cell.

    Spark doesn't foresee how many rows the levels and cells make.  All joins merge sorted
    rows, as it would otherwise take these tables for small and broadcast them.
    """
    at, cell = ["lat", "lon"], ["level", "x", "y", "z"]
    places = checkpointed(places.dropna(subset=at))
    first = places.withColumn("turn", F.row_number().over(Window.partitionBy(*at).orderBy(*names))).where(F.col("turn") <= k + 1)
    # The order of checkpointed rows is fixed, and so are these numbers.
    spots = (checkpointed(first.groupBy(*at).agg(F.collect_list(F.struct(*names, *carry)).alias("here")))
             .withColumn("spot", F.monotonically_increasing_id()))
    located = spots.select("spot", *at)
    cells = _cells(located, list(range(_deepest_full(located, k) + 1)))
    origins = lambda df: df.withColumnsRenamed({"spot": "origin", "lat": "from_lat", "lon": "from_lon"})
    between = distance_mm(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon"))
    by_distance = Window.partitionBy("origin").orderBy("millimetres")

    full = cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("held")).where((F.col("held") > k) | (F.col("level") == 0))
    own = cells.join(full.hint("merge"), cell).groupBy("spot").agg(F.max(F.struct(*cell, "held", *at)).alias("own")).select("spot", "own.*")
    # The bound is the distance to the k-th other location of the own cell, or to the last if all the globe has fewer.
    bounded = (origins(own).join(cells.hint("merge"), cell).withColumn("millimetres", between)
               .withColumn("turn", F.row_number().over(by_distance)).where(F.col("turn") <= k + 1)
               .where(F.col("turn") == F.least("held", F.lit(k + 1)))
               .select(F.col("origin").alias("spot"), F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"), *cell,
                       F.col("millimetres").alias("bound")))

    # Locations at the same distance all stay until names can settle the tie.
    found = (origins(_cells_within(bounded)).join(cells.hint("merge"), cell).withColumn("millimetres", between)
             .where(F.col("millimetres") <= F.col("bound"))
             .withColumn("turn", F.rank().over(by_distance)).where(F.col("turn") <= k + 1).select("origin", "spot", "millimetres"))
    named = found.join(spots.select("spot", "here").hint("merge"), "spot").select("origin", "millimetres", F.inline("here"))
    closest = (named.withColumn("turn", F.row_number().over(by_distance.orderBy("millimetres", *names))).where(F.col("turn") <= k + 1)
               .groupBy(F.col("origin").alias("spot")).agg(F.array_sort(F.collect_list(F.struct("millimetres", *names, *carry))).alias("near")))
    itself = lambda one: F.struct(*(one[name] for name in names)) == F.struct(*names)
    return (places.join(located.hint("merge"), at).join(closest.hint("merge"), "spot")
            .withColumn("neighbours", F.slice(F.filter("near", lambda one: ~itself(one)), 1, k)).drop("near", "spot"))
