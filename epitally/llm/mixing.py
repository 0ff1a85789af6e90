"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.ranking import rank_within_groups
from epitally.session import checkpointed, table_path

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, giving no source over ``most`` times its own size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else unit * weights[i]
        left -= sum(targets[i] for i in above)
        open_ = open_ - above if above else set()
    return targets


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """How many ``copies`` of each document a mix by source weight takes.

    A source's weight is the entry of ``weights`` at its place in code-point
    order, repeating, a null source last.  Sizes are word counts (null text:
    0), and the mix is as large as the input.  Every document of a source is
    due the same expected number of copies, target over source size.  Within a
    source, documents stand in order of size; the running sum of expected
    copies starts at one random offset, and a document is taken once for each
    whole number its own step crosses.  Neighbours have like sizes, so the
    words taken stay within about one long document of the target.

    Returns one row per distinct (doc_id, source, size): ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``copies``.  Rows equal
    in all three are taken equally often.
    """
    sized = checkpointed(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    totals = sorted(((r["source"], r["total"]) for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_out([t for _, t in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    plan = docs.sparkSession.createDataFrame(
        [(i, s, t, g) for i, ((s, t), g) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double")
    units = sized.distinct().join(
        plan.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    ranked = rank_within_groups(units, ["source_no"], [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], rank="place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 20)) / float(1 << 20)
    return ranked.withColumn("copies", F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix by source weight takes of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_weights(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: every row as often as the mix takes it, with all its columns."""
    taken = mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    packed = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return (packed.join(taken, F.col("id").eqNullSafe(F.col("doc_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
