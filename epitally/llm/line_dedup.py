"""Reversible line deduplication: sharded cuckoo filters over exact reference counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.llm import arrays
from epitally.llm.cuckoo import CuckooFilter
from epitally.session import checkpointed, table_path

MIN_LENGTH = 10
#: Shared keys that one filter shard is laid out for.
SHARD_KEYS = 1 << 20
_WHITE = " \t\n\v\f\r"


def _line_keys(texts: pa.Array) -> tuple[pa.Array, pa.Array, list[bytes | None]]:
    """Each text's lines (as a list array), all of them flat, and their keys; too short lines have none."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = lists.flatten()
    keys = pc.ascii_trim(pc.ascii_lower(lines), characters=_WHITE)
    long_enough = pc.greater_equal(pc.utf8_length(keys), MIN_LENGTH)
    digests = [xxhash.xxh3_128_digest(key.as_buffer()) if key.is_valid else None
               for key in pc.if_else(long_enough, keys.cast(pa.large_binary()), None)]
    return lists, lines, digests


def line_references(docs: DataFrame) -> DataFrame:
    """One row (``key``, ``doc_id``) for each document and each distinct line key in it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            lists, _, digests = _line_keys(batch.column("text"))
            docs_of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            rows = sorted({(d, k) for d, k in zip(docs_of.tolist(), digests) if k is not None})
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for _, k in rows], pa.binary()),
                 batch.column("doc_id").take(pa.array([d for d, _ in rows], pa.int64()))], names=["key", "doc_id"])

    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(run, "key binary, doc_id long").distinct())


def _numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(k)[:8] for k in keys), dtype="<u8")


@dataclass
class LineIndex:
    """The lines of a set of documents.

    ``references`` has one row per document and line key; counting them is
    exact.  ``filters`` has one cuckoo filter per shard over the keys that two
    or more documents share; it spares all other lines the join with the
    counts.  Documents can be added and deleted at any time: keys whose count
    reaches two enter their filter, and keys that fall below two leave it.
    """

    references: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> LineIndex:
        """Index documents from scratch."""
        references = checkpointed(line_references(docs))
        shared = _counts(references).where("n_docs > 1")
        shards = 1 + shared.count() // SHARD_KEYS
        return cls(references, checkpointed(_filters(shared, shards)), shards)

    def add(self, docs: DataFrame) -> LineIndex:
        """This index with more documents; those already in it change nothing."""
        new = checkpointed(line_references(docs).join(self.references, ["key", "doc_id"], "left_anti"))
        return self._changed(checkpointed(self.references.union(new)), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """This index without the documents of column ``doc_id``, as if they had never been added."""
        ids = doc_ids.select("doc_id").distinct()
        gone = checkpointed(self.references.join(ids, "doc_id", "left_semi").select("key", "doc_id"))
        left = self.references.join(ids, "doc_id", "left_anti").select("key", "doc_id")
        return self._changed(checkpointed(left), gone)

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        keys = touched.select("key").distinct()
        before = _counts(self.references.join(keys, "key", "left_semi")).select("key", F.col("n_docs").alias("before"))
        after = _counts(references.join(keys, "key", "left_semi")).select("key", F.col("n_docs").alias("after"))
        crossed = (keys.join(before, "key", "left").join(after, "key", "left").fillna(0, ["before", "after"])
                   .where("(before > 1) != (after > 1)")
                   .select(_shard(self.shards), "key", (F.col("after") > 1).alias("enters")))

        def update(old: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
            shard = int((old if len(old) else change)["shard"].iloc[0])
            table = CuckooFilter.from_bytes(old["cells"].iloc[0]) if len(old) else CuckooFilter.for_keys(len(change))
            table.delete(_numbers(change["key"][~change["enters"].astype(bool)]))
            whole = table.insert(_numbers(change["key"][change["enters"].astype(bool)]))
            return pd.DataFrame({"shard": [shard], "cells": [table.to_bytes() if whole else None]})

        filters = checkpointed(self.filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
                               .applyInPandas(update, "shard int, cells binary"))
        full = filters.where("cells is null").select("shard")
        again = _filters(_counts(references).where("n_docs > 1").withColumn("shard", _shard(self.shards))
                         .join(full, "shard", "left_semi").select("key"), self.shards)
        return LineIndex(references, checkpointed(filters.where("cells is not null").union(again)), self.shards)

    def surplus(self) -> DataFrame:
        """The references whose lines go: shared keys in all documents but the smallest ``doc_id`` that has them."""
        return (self._maybe_shared().join(_counts(self.references).where("n_docs > 1"), "key")
                .where("doc_id != owner").select("key", "doc_id"))

    def _maybe_shared(self) -> DataFrame:
        """References that pass their shard's filter.

        A shard's rows are dealt to several tasks, so that a key which many
        documents hold does not end in one.  Each task reads the shard's filter
        first and then streams the rows past it.
        """
        spark = self.references.sparkSession
        deals = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // self.shards)
        tables = self.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"),
                                     "cells", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("long").alias("doc_id"))
        rows = self.references.select(_shard(self.shards), F.pmod(F.xxhash64("doc_id"), F.lit(deals)).cast("int").alias("deal"),
                                      F.lit(None).cast("binary").alias("cells"), "key", "doc_id")

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, table = None, None
            for batch in batches:
                frame = batch.to_pandas()
                for number, part in frame.groupby("shard", sort=False):
                    if number != shard:
                        shard, table = number, None
                    cells = part["cells"].dropna()
                    if len(cells):
                        table = CuckooFilter.from_bytes(cells.iloc[0])
                    part = part[part["key"].notna()]
                    if table is not None and len(part):
                        part = part[table.has(_numbers(part["key"]))]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part["key"], pa.binary()), pa.array(part["doc_id"].astype("int64"), pa.int64())],
                            names=["key", "doc_id"])

        return (tables.union(rows).repartition("shard", "deal")
                .sortWithinPartitions("shard", F.col("cells").isNull())
                .mapInArrow(run, "key binary, doc_id long"))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("owner"))


def _filters(shared: DataFrame, shards: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        size, keys = len(rows), _numbers(rows["key"])
        while not (table := CuckooFilter.for_keys(size)).insert(keys):
            size *= 2
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "cells": [table.to_bytes()]})

    return shared.select(_shard(shards), "key").groupBy("shard").applyInPandas(build, "shard int, cells binary")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that an earlier document of the index has.

    A line's key is the line stripped of white space, with A-Z lower-cased.
    Keys of at least ten characters that two or more documents share keep
    their lines in the smallest ``doc_id`` only.  Adds ``n_lines`` (before)
    and ``n_dropped``, in place of columns of that name.  A null text counts as one empty line and becomes an
    empty text.  Rows that share an id count as one document; a row without an
    id neither loses lines nor makes others lose them.
    """
    surplus = index.surplus().groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others")).join(surplus, "doc_id", "left").drop("doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            kept, dropped = texts.to_pylist(), np.zeros(len(texts), dtype=np.int64)
            rows = np.flatnonzero(pc.is_valid(batch.column("keys")).to_numpy(zero_copy_only=False))
            lists, _, digests = _line_keys(texts.take(pa.array(rows)))
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            for row, end, lines in zip(rows, ends, lists.to_pylist()):
                gone = set(batch.column("keys")[row].as_py())
                left = [x for x, key in zip(lines, digests[end - len(lines):end]) if key not in gone]
                kept[row], dropped[row] = "\n".join(left), len(lines) - len(left)
            counts = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), batch.column("others"), counts, pa.array(dropped)],
                names=["text", "others", "n_lines", "n_dropped"])

    kinds = T.StructType([T.StructField("text", T.StringType()), packed.schema["others"],
                          T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return packed.mapInArrow(run, kinds).select(
        *(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")),
        "n_lines", "n_dropped")


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that an earlier one has, with all other columns as they were."""
    packed = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    return drop_repeated_lines(packed, LineIndex.of(docs)).select(
        *(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line deduplication does to every document: lines before, lines dropped, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, LineIndex.of(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
