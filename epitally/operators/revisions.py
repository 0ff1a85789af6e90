"""Merging revisions of keyed rows.

The winner of a key is the row with the greatest tuple of preference columns.
``max`` over a struct compares field by field, so the merge is one hash
aggregate with a map-side partial step: it does not depend on row order, is
idempotent (merging the result again changes nothing) and a key with very many
revisions is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_revision(df: DataFrame, keys: list[str], preference: list[str],
                    carry: list[str]) -> DataFrame:
    """One row per key: the values of ``carry`` from the row that is greatest in ``preference``."""
    fields = list(dict.fromkeys([*preference, *carry]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])
