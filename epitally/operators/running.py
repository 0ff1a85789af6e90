"""Running aggregates along an ordered key that stay parallel when one key is huge.

A window partitioned by the key would put a whole key in one task.  Here the
order column is cut into fixed blocks: each block's maximum is taken by a
map-side aggregate, the maximum of all earlier blocks by a window over the
small table of blocks, and the running maximum inside a block by a window
partitioned by (key, block).  Combined, each row gets the maximum over all
earlier rows of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK = 100_000


def max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a smaller ``order``.

    ``order`` is an integer column that is unique within a key.
    """
    # Exact integer division, so offsets beyond 2^53 still fall in the right block.
    blocked = df.withColumn("_blk", F.expr(f"`{order}` div {int(block)}"))
    per_block = blocked.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(inside))
    joined = local.join(prior, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_prior")).drop("_blk", "_local", "_prior")
