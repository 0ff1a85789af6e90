"""Least-squares trend (slope of a straight line with intercept).

The slope is ``(n*Sxy - Sx*Sy) / (n*Sxx - Sx^2)``.  All sums are exact
integers (positions and counts are integers), the products are taken as
``decimal(38,0)`` so that they cannot wrap, and only the final quotient is
rounded to a double.  Numerator and denominator convert to doubles exactly
while they stay below 2^53, which makes the quotient the correctly rounded
rational; a floating ``regr_slope`` would order ties differently between
engines.  Fewer than two points have no slope (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def slope_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> Column:
    """Slope from exact integer sums over n points; null when n < 2."""
    nd = n.cast(EXACT)
    num = nd * sxy.cast(EXACT) - sx.cast(EXACT) * sy.cast(EXACT)
    den = nd * sxx.cast(EXACT) - sx.cast(EXACT) * sx.cast(EXACT)
    return F.when(n >= 2, num.cast("double") / den.cast("double"))


def array_slope(y: Column) -> Column:
    """Slope of the points (i, y[i]) for i = 0 .. size(y) - 1."""
    n = F.size(y).cast("long")
    # Exact accumulators: sums of position times count can pass 2^63 for long
    # series of large counts.
    sy = F.aggregate(y, F.lit(0).cast(EXACT), lambda acc, v: (acc + v.cast(EXACT)).cast(EXACT))
    sxy = F.aggregate(F.sequence(F.lit(0), F.size(y) - 1), F.lit(0).cast(EXACT),
                      lambda acc, i: (acc + i.cast(EXACT) * F.get(y, i).cast(EXACT)).cast(EXACT))
    sx = (n * (n - 1)).cast(EXACT) / 2
    sxx = ((n - 1) * n * (n * 2 - 1)).cast(EXACT) / 6
    return F.when(n >= 2, slope_from_sums(n, sx.cast(EXACT), sy, sxx.cast(EXACT), sxy))


def trend(df: DataFrame, keys: list[str], x: str, y: str, days: str = "days") -> DataFrame:
    """One row per key with the slope of ``y`` against ``x`` and the number of points."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col(x).cast("long")).alias("_sx"),
                 F.sum(F.col(y).cast("long")).alias("_sy"),
                 F.sum(F.col(x).cast("long") * F.col(x).cast("long")).alias("_sxx"),
                 F.sum(F.col(x).cast(EXACT) * F.col(y).cast(EXACT)).alias("_sxy"))
            .select(*keys,
                    slope_from_sums(F.col("_n"), F.col("_sx"), F.col("_sy"),
                                    F.col("_sxx"), F.col("_sxy")).alias("slope"),
                    F.col("_n").cast("int").alias(days)))
