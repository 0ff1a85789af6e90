"""Weekly statistics of daily values.

The default mean is the integer-truncated (floor) mean, and the deviation is
taken around that truncated mean; ``exact=True`` gives the plain mean and the
population deviation.  Sums are exact integers, so the result does not depend
on the order of rows or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.calendar import iso_week_year, week_label

EXACT = "decimal(38,0)"


def weekly_stats(df: DataFrame, keys: list[str], date: str, value: str,
                 exact: bool = False) -> DataFrame:
    """max, min, avg and dev_std of ``value`` per key, ISO week-year and ISO week."""
    x = F.col(value).cast("long")
    agg = (df.withColumn("year", iso_week_year(date)).withColumn("week", week_label(date))
           .groupBy(*keys, "year", "week")
           .agg(F.max(x).alias("max"), F.min(x).alias("min"),
                F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s"),
                F.sum(x.cast(EXACT) * x.cast(EXACT)).alias("_ss")))
    n, s, ss = F.col("_n"), F.col("_s").cast(EXACT), F.col("_ss")
    if exact:
        avg = F.col("_s").cast("double") / n.cast("double")
        spread = n.cast(EXACT) * ss - s * s
        dev = F.sqrt(spread.cast("double")) / n.cast("double")
    else:
        m = ((s - F.pmod(s, n.cast(EXACT))) / n.cast(EXACT)).cast(EXACT)
        avg = m.cast("double")
        spread = ss - m * s * 2 + m * m * n.cast(EXACT)
        dev = F.sqrt(spread.cast("double") / n.cast("double"))
    return agg.select(*keys, "year", "week", "max", "min",
                      avg.alias("avg"), dev.alias("dev_std"))
