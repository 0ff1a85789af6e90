"""Removal of repeated passages: windows of words are grouped by an anchor in them and compared by hash."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import arrays
from epitally.session import checkpointed, table_path

WINDOW = 35
#: Words of an anchor, by which windows are grouped.
ANCHOR = 12
_PLACE_BITS = np.uint64(26)
SLICE_BYTES = 4 << 20


def _parse(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the words' ranges by text, and the start of every whole window."""
    data, offsets = arrays.flat_bytes(texts)
    starts, ends, ranges = arrays.word_spans(data, offsets)
    return arrays.span_hashes(data, starts, ends), ranges, arrays.whole_runs(ranges, WINDOW)


def _anchors(grams: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """For each window the place of its anchor: the leftmost of its ``width`` grams with the least hash."""
    places = np.arange(len(grams), dtype=np.uint64)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | places
    powers, step = {1: least}, 1
    while 2 * step <= width:
        powers[2 * step] = np.minimum(powers[step][:-step], powers[step][step:])
        step *= 2
    found = np.minimum(powers[step][windows], powers[step][windows + width - step])
    return (found & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def reference_blocks(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The index: every document cut into blocks, one for each anchor.

    A block (``doc_id``, ``start``, ``windows``) holds the windows that have
    the same anchor.  ``anchor`` is the hash of the anchor's words and
    ``content`` that of all the block's words.  A window's anchor depends on
    nothing but its own words, so equal windows always have equal anchors.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches, max_bytes=SLICE_BYTES):
            words, ranges, windows = _parse(batch.column("text"))
            if not len(windows):
                continue
            grams, whole = arrays.run_hashes(words, ANCHOR), arrays.run_hashes(words, window)
            place = _anchors(grams, windows, window - ANCHOR + 1)
            first = np.flatnonzero(np.diff(place, prepend=-1))
            last = np.append(first[1:], len(place)) - 1
            size = (last - first + 1).astype(np.uint64)
            text = np.searchsorted(ranges, windows[first], side="right") - 1
            content = arrays.mixed(whole[windows[first]] ^ arrays.mixed(whole[windows[last]] + size, 1), 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[place[first]].view(np.int64)), pa.array(content.view(np.int64)),
                 batch.column("doc_id").take(pa.array(text)), pa.array((windows[first] - ranges[text]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], names=["anchor", "content", "doc_id", "start", "windows"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        run, "anchor long, content long, doc_id long, start int, windows int")


def _boundary_windows(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The hash and place of every single window in ``blocks``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches, max_bytes=SLICE_BYTES):
            words, ranges, _ = _parse(batch.column("text"))
            lists = batch.column("blocks")
            fields = lists.flatten()
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            start, size = fields.field("start").to_numpy(), fields.field("windows").to_numpy()
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text, place = np.repeat(text, size), np.repeat(start, size) + inner
            found = arrays.run_hashes(words, WINDOW)[ranges[text] + place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array(place.astype(np.int32))],
                names=["content", "doc_id", "start"])

    wanted = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("blocks"))
    return docs.join(wanted, "doc_id").mapInArrow(run, "content long, doc_id long, start int")


def repeated_factors(docs: DataFrame) -> DataFrame:
    """The parts of documents that are copies: rows (``doc_id``, ``start``, ``windows``).

    The blocks of all documents are grouped by anchor.  A block whose anchor
    occurs once in the corpus is new text.  Where all blocks with one anchor
    hold the same words, they are copies and count as a whole.  Where they
    differ, copies may begin or end there: blocks with equal words still count as a whole, and the windows
    of one of them and of all other blocks are looked up one by one.
    """
    blocks = reference_blocks(docs)
    known = (blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("boundary"))
             .where("n > 1").drop("n"))
    hits = checkpointed(blocks.join(known, "anchor").select("content", "doc_id", "start", "windows", "boundary"))
    edges = hits.where("boundary").drop("boundary")
    kinds = edges.groupBy("content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    edges = checkpointed(edges.join(kinds, "content").select(
        "doc_id", "start", "windows", (F.col("n") > 1).alias("copied"), (F.col("first") == F.struct("doc_id", "start")).alias("first")))
    singles = _boundary_windows(docs, edges.where("first"))
    again = singles.groupBy("content").agg(F.count("*").alias("n")).where("n > 1").select("content")
    place = ["doc_id", "start", "windows"]
    return (hits.where("not boundary").select(place).union(edges.where("copied").select(place))
            .union(singles.join(again, "content").select("doc_id", "start", F.lit(1).alias("windows"))))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without the words of passages that occur elsewhere too.

    A word goes if it lies in a window of 35 words that also starts at any
    other place of the corpus, the same document included; no copy is spared.
    The other words stay, joined by one space.  Adds ``n_words`` (before) and
    ``n_removed``.  A null text has no words.  Rows must have an id of their
    own: those without one are neither compared nor changed.
    """
    texts = docs.select("doc_id", "text")
    factors = repeated_factors(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("factors"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches, max_bytes=SLICE_BYTES):
            kept, before, removed = [], [], []
            for text, factors_ in zip(batch.column("text").to_pylist(), batch.column("factors")):
                words = (text or "").encode().split()
                before.append(len(words))
                if factors_.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    start = factors_.values.field("start").to_numpy()
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + factors_.values.field("windows").to_numpy() + WINDOW - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(before[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"])

    # Both joins with the texts need the same rows in the same order, so Spark shuffles the texts once.
    matched = texts.where("doc_id is not null").join(factors, "doc_id", "left")
    nameless = texts.where("doc_id is null").withColumn("factors", F.lit(None).cast(matched.schema["factors"].dataType))
    return matched.union(nameless).mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages does to every document, with a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
