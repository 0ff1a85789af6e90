"""Near-duplicate vectors by spherical-cap filters with structured random directions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.blocks import paired_blocks
from epitally.llm.components import connected_components
from epitally.session import checkpointed, table_path

PARTS = 2
#: Filters that a random vector passes on average, and vectors that a filter then holds.
PASSED = 24
HELD = 64
BLOCK_ROWS = 1024


class CapFilters:
    """Directions made of one code word per part of the rotated vector.

    A vector passes every filter whose direction it exceeds the threshold
    with.  Vectors that are close to each other pass mostly the same ones.
    """

    def __init__(self, width: int, vectors: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = max(4, int(np.ceil((PASSED * max(vectors, 1) / HELD) ** (1 / PARTS))))
        self.rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
        self.cuts = np.linspace(0, width, PARTS + 1).astype(int)
        self.books = [self._directions(rng, b - a) for a, b in zip(self.cuts, self.cuts[1:])]
        share = min(0.5, PASSED / self.words**PARTS)
        self.threshold = NormalDist().inv_cdf(1 - share) * (PARTS / width) ** 0.5

    def _directions(self, rng: np.random.Generator, width: int) -> np.ndarray:
        rows = rng.standard_normal((self.words, max(width, 1)))[:, :width]
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of all filters that unit vectors exceed, found part by part.

        A partial direction is followed only while the best words of the parts
        to come can still lift it over the threshold.  A vector that exceeds no
        filter is given its best one.
        """
        turned = units @ self.rotation
        scores = [turned[:, a:b] @ book.T for a, b, book in zip(self.cuts, self.cuts[1:], self.books)]
        best = [s.max(axis=1) for s in scores]
        need = np.minimum(self.threshold, sum(best) - 1e-9)
        rows, names, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for part, score in enumerate(scores):
            ahead = sum(best[part + 1:], np.zeros(len(units)))
            total = sums[:, None] + score[rows]
            at, word = np.nonzero(total + ahead[rows][:, None] >= need[rows][:, None])
            rows, names, sums = rows[at], names[at] * self.words + word, total[at, word]
        return rows, names


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one width as rows of length one, in double precision."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether it is the vector's own).  Vectors that are null, empty or
    zero, hold null or non-finite components, or have no label or id link with
    nothing.  Vectors of different widths are never compared.  Rows that share an
    id count as one vector and get the same result; if they differ, one of them
    stands for all, always the same.

    Equal vectors count as one with a weight.  The others are compared exactly
    in blocks of those that pass the same filter; a few links whose vectors
    have no filter in common may be missed.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select("vec_id", "label", "embedding")
    sound = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(
        "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    marked = sound.withColumn("h1", F.xxhash64("embedding")).withColumn("h2", F.xxhash64(F.lit(1), "embedding"))
    key = ["label", "h1", "h2"]
    own = marked.groupBy("vec_id").agg(F.min(F.struct(*key)).alias("key")).select("vec_id", "key.*")
    firsts = own.groupBy(*key).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    copies = checkpointed(own.join(firsts, key).select("vec_id", *key, "first", "copies"))
    units = checkpointed(marked.join(copies.where("vec_id = first").drop("first"), ["vec_id", *key])
                         .dropDuplicates(["vec_id"]).withColumn("width", F.size("embedding")))
    counts = {r["width"]: r["n"] for r in units.groupBy("width", "label").agg(F.count("*").alias("n"))
              .groupBy("width").agg(F.max("n").alias("n")).collect()}

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {width: CapFilters(width, n) for width, n in counts.items()}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                matrix = _matrix(part.column("embedding"))
                row, name = filters[width].passed(matrix)
                cuts = np.searchsorted(row, np.arange(len(matrix) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("vec_id", "label", "width", "copies", "embedding")),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(name))],
                    names=["vec_id", "label", "width", "copies", "embedding", "filters"])

    decoded = checkpointed(units.select("vec_id", "label", "width", "copies", "embedding").mapInArrow(
        decode, f"vec_id long, label int, width int, copies long, embedding {kind}, filters array<long>"))
    members = decoded.select("vec_id", "label", "width", F.explode("filters").alias("filter"))
    keys = ["label", "width", "filter"]
    blocks = paired_blocks(members, keys, "vec_id", BLOCK_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        ids, part, copies = (table.column(c).to_numpy() for c in ("vec_id", "part", "copies"))
        matrix = _matrix(table.column("embedding"))
        a, b = np.nonzero(np.triu(matrix @ matrix.T >= least, 1))
        if table.column("block_i")[0] != table.column("block_j")[0]:
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        # A pair that passes several filters counts in the first of them only.
        passed, own = [frozenset(x) for x in table.column("filters").to_pylist()], table.column("filter")[0].as_py()
        new = np.array([min(passed[i] & passed[j]) == own for i, j in zip(a, b)], dtype=bool)
        links = np.zeros(len(ids), dtype=np.int64)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        root = np.arange(len(ids))
        while True:
            before = root.copy()
            np.minimum.at(root, b, before[a])
            np.minimum.at(root, a, before[b])
            root = root[root]
            if (root == before).all():
                break
        linked = np.unique(np.concatenate([a, b])).astype(np.int64)
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = checkpointed(blocks.join(decoded.drop("label", "width"), "vec_id").groupBy(*keys, "block_i", "block_j")
                         .applyInArrow(compare, "vec_id long, links long, root long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
                                      .union(copies.select("vec_id", "first")))
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    totals = copies.join(links, "first", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).dropDuplicates(["vec_id"])
    return (vectors.select("vec_id").join(totals, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links among all embeddings."""
    return linked_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
