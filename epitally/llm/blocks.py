"""All-pairs work inside groups of any size, dealt out in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, keys: list[str], ident: str, rows: int) -> DataFrame:
    """Deal every group's members so that any two of them meet in exactly one block.

    Adds ``part``, ``block_i`` and ``block_j``.  A group of up to ``rows``
    members is one block.  A larger one is cut into parts, and each pair of
    parts becomes a block of its own, so no task ever holds more than two
    parts.  Groups of one member are left out.  In a block with
    ``block_i < block_j`` only pairs from different parts are new.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    parts = F.ceil(F.col("group_rows") / rows)
    part = F.pmod(F.xxhash64(ident), parts).cast("int")
    others = F.sequence(F.lit(0), (parts - 1).cast("int"))
    return (members.join(sizes, keys)
            .withColumn("part", part)
            .withColumn("other", F.explode(others))
            .withColumn("block_i", F.least("part", "other"))
            .withColumn("block_j", F.greatest("part", "other"))
            .drop("other", "group_rows"))
