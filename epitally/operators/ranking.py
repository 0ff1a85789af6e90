"""Top-k and ranking.

* ``top_k``: the k first rows of a total order, planned as a map-side top-k
  per partition and one merge of at most k rows per partition
  (``TakeOrderedAndProject``).
* ``top_k_per_group``: the k first rows of each group, planned with
  ``WindowGroupLimit`` so that each partition sends at most k rows per group
  to the shuffle however large a group is.
* ``rank_within_groups``: a full, gap-free ranking for a few very large
  groups (months, or the whole table).  A window would put each group in one
  task; instead the rows are range-partitioned on (group, order), counted per
  partition, and each row's rank is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.session import checkpointed

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their 1-based rank (int)."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so a single partition is bounded by k.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], k: int, order: list[Column],
                    rank: str = "rank") -> DataFrame:
    """The first k rows of each group with their 1-based rank (int)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .filter(F.col(rank) <= k)
            .withColumn(rank, F.col(rank).cast("int")))


def rank_within_groups(df: DataFrame, groups: list[str], order: list[Column],
                       rank: str = "rank", group_size: str | None = None) -> DataFrame:
    """Rank every row 1, 2, ... within its group by ``order`` (bigint), distributed.

    ``order`` must make the order total (add tie-breaking columns), otherwise
    the ranks of equal rows are arbitrary.  ``group_size`` optionally adds the
    number of rows of the group.  Group columns must not be null.
    """
    sort_keys = [F.col(g).asc() for g in groups] + list(order)
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds come from a sample; freeze the partitioning so that counting
    # and numbering see the same rows in the same partitions.
    frozen = checkpointed(ranged)
    low = F.lit((1 << _INDEX_BITS) - 1).cast("long")
    tagged = (frozen.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(low)))
    seg = (tagged.groupBy("_pid", *groups)
           .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    seg = seg.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(by_group.orderBy("_pid")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if group_size:
        seg = seg.withColumn(group_size, F.sum("_cnt").over(by_group))
    seg = seg.drop("_cnt")
    out = (tagged.join(seg, ["_pid", *groups])
           .withColumn(rank, F.col("_offset") + F.col("_idx") - F.col("_first") + 1)
           .drop("_pid", "_idx", "_first", "_offset"))
    return out
