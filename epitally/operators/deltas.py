"""Turning running totals into increments.

Two different rules are in use and must not be merged:

* ``clamped_increments`` (wide series): each value minus the previous
  position's raw value, floored at 0; the first value passes through.  After a
  dip (10, 8, 12) the next day is measured from the lower value (10, 0, 4).
* ``calendar_increments`` (counter bulletins): today minus the previous
  calendar day, kept when negative; when that day is absent (first day or a
  gap) the cumulative value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(values: Column) -> Column:
    """The array shifted by one position: null, values[0], ..., values[n-2]."""
    return F.slice(F.concat(F.array(F.lit(None).cast("long")), values), 1, F.size(values))


def clamped_increments(cumulative: Column) -> Column:
    """array<bigint> of floored day-over-day increases of an array of running totals.

    Written with ``zip_with`` against the shifted array rather than indexing
    the array inside the lambda, so the cost stays linear in the array length
    even when Catalyst inlines ``cumulative`` into a pushed-down filter.
    """
    return F.zip_with(cumulative, previous_values(cumulative),
                      lambda v, p: F.when(p.isNull(), v).otherwise(F.greatest(v - p, F.lit(0))))


def calendar_increments(df: DataFrame, keys: list[str], date: str, measures: list[str],
                        gap_flag: str = "after_gap") -> DataFrame:
    """Replace each measure by its increase over the previous calendar day of the same key.

    The input holds one row per key and date.  The window is partitioned by
    the key, so each partition holds one series of at most one row per day.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    prev_date = F.lag(date).over(w)
    follows = prev_date.isNotNull() & (F.datediff(F.col(date), prev_date) == 1)
    out = df.withColumn("_follows", follows)
    for m in measures:
        out = out.withColumn(m, F.when(F.col("_follows"), F.col(m) - F.lag(m).over(w)).otherwise(F.col(m)))
    return out.withColumn(gap_flag, ~F.col("_follows")).drop("_follows")
