"""Consecutive 0-based ordinals of rows in a sort order, per group, without one-task windows.

Rows are range-partitioned and sorted on (group, order) and frozen with a
checkpoint; each partition's rows of a group are counted, prefix sums over
partitions give offsets, and a row's ordinal is its offset plus its position
in the partition.  Only the table of (partition, group) counts is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.operators.ranking import rank_within_groups


def ordinals(df: DataFrame, groups: list[str], order: list[Column], name: str = "ordinal") -> DataFrame:
    ranked = rank_within_groups(df, groups, order, rank="_rank")
    return ranked.withColumn(name, F.col("_rank") - 1).drop("_rank")
