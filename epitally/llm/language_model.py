"""Scores of texts under a word model and a byte-level context-tree model of the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import arrays
from epitally.llm.context_tree import CUT, DEPTH, EDGE, branch_scores, branch_weights, trunk_chances
from epitally.session import checkpointed, table_path

#: Most frequent words that tasks look up by themselves; all others are joined.
FREQUENT = 1 << 18
#: The same for bytes with their contexts.
FREQUENT_GRAMS = 1 << 19
SLICE_BYTES = 4 << 20
#: Grams of the context tree that a task works on at a time; a branch isn't divided.
_PART = 1 << 18
_BRANCH_BITS = 8 * (DEPTH + 1 - CUT)
_END_WORD = np.uint64(1)
_WORD, _GRAM = 0, 1


def _bytes_with_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts set apart by edge bytes, the places to score (each text and one edge), and their ranges."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    out = np.full(len(data) + DEPTH * (n + 1), EDGE, dtype=np.uint8)
    out[np.arange(len(data)) + DEPTH * (text + 1)] = data
    ranges = offsets + np.arange(n + 1)
    places = np.arange(ranges[-1]) + DEPTH + (DEPTH - 1) * np.repeat(np.arange(n), np.diff(ranges))
    return out, places, ranges


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, ranges = arrays.word_spans(data, offsets)
    return arrays.span_hashes(data, starts, ends), ranges


def _grams(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each byte with those before it as one number, the nearest of them in the highest position."""
    gram = np.zeros(len(places), dtype=np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        gram = (gram << 8) | padded[places - back]
    return gram


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word (a hash) and each byte with the bytes before it occur: ``kind``, ``key``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches, max_bytes=SLICE_BYTES):
            data, offsets = arrays.flat_bytes(batch.column("text"), lower=True)
            words, word_counts = np.unique(_words(data, offsets)[0], return_counts=True)
            grams, gram_counts = np.unique(_grams(*_bytes_with_edges(data, offsets)[:2]), return_counts=True)
            words = np.append(words, _END_WORD)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([_WORD, _GRAM], [len(words), len(grams)]).astype(np.int32)),
                 pa.array(np.concatenate([words.view(np.int64), grams])),
                 pa.array(np.concatenate([word_counts, [batch.num_rows], gram_counts]))], names=["kind", "key", "n"])

    return (docs.select("text").mapInArrow(run, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _distinct_grams(docs: DataFrame) -> DataFrame:
    """Every byte with its context in ``docs``, once or more: ``key``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches, max_bytes=SLICE_BYTES):
            data, offsets = arrays.flat_bytes(batch.column("text"), lower=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.unique(_grams(*_bytes_with_edges(data, offsets)[:2])))], names=["key"])

    return docs.select("text").mapInArrow(run, "key long")


def _whole_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in pieces that end where a branch of the context tree ends."""
    parts, size, enough = [], 0, _PART
    for batch in batches:
        parts.append((batch.column("key").to_numpy(), batch.column("n").to_numpy()))
        size += batch.num_rows
        if size >= enough:
            keys, n = (np.concatenate(column) for column in zip(*parts))
            cut = np.searchsorted(keys, keys[-1] >> _BRANCH_BITS << _BRANCH_BITS)
            if cut:
                yield keys[:cut], n[:cut]
            parts, size = [(keys[cut:], n[cut:])], len(keys) - cut
            enough = max(_PART, 2 * size)
    if size:
        yield tuple(np.concatenate(column) for column in zip(*parts))


def _columns(table: DataFrame) -> list[np.ndarray]:
    """The columns of a small table of numbers."""
    return [column.to_numpy() for column in table.toArrow().columns]


def _frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, not more than ``most``; rows with like ``n`` are taken or left together."""
    size = F.floor(8 * F.log2(F.when(F.col("n") > 0, F.col("n"))))
    least, taken = None, 0
    for group, rows in sorted(table.where("n > 0").groupBy(size).count().collect(), reverse=True):
        taken += rows
        if taken > most:
            break
        least = group
    return table.where(F.lit(False) if least is None else size >= least)


def gram_scores(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """The context tree's log10 for every byte with its context in ``docs`` or the counted texts: ``key``, ``n``, ``log10``.

    Each task weighs whole branches, which begin at contexts of two bytes.  The
    driver only weighs the trunk above them, whose size does not follow the
    corpus, and tasks then finish the scores.
    """
    grams = (counts.where(f"kind = {_GRAM}").select("key", "n").union(_distinct_grams(docs).select("key", F.lit(0).cast("long")))
             .groupBy("key").agg(F.sum("n").alias("n")).withColumn("branch", F.shiftright("key", _BRANCH_BITS)))
    grams = checkpointed(grams.repartition("branch").sortWithinPartitions("key"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in branch_weights(keys, n)], names=["decision", "weight"])

    short = (grams.groupBy((F.col("branch") * 256 + F.col("key") % 256).alias("key")).agg(F.sum("n").alias("n"))
             .orderBy("key"))
    branches = grams.select("key", "n").mapInArrow(weigh, "decision long, weight double")
    trunk = docs.sparkSession.sparkContext.broadcast(trunk_chances(*_columns(short), *_columns(branches)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_branches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(n), pa.array(branch_scores(keys, n, trunk.value))], names=["key", "n", "log10"])

    return grams.select("key", "n").mapInArrow(score, "key long, n long, log10 double")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` under models of the ``training`` texts.

    A-Z count as lower case, and a null text as empty.  ``n_tokens`` counts the
    words and one end, ``n_known`` those that the training texts have, and
    ``train_tokens`` all of theirs.  ``base_score`` is the log10 probability
    under single-token counts with one added to each; ``score`` that under the
    byte-level context tree, the end of the text included.  ``bits_per_byte``
    is the code length that follows from it.
    """
    spark = docs.sparkSession
    counts = checkpointed(corpus_counts(training))
    words = counts.where(f"kind = {_WORD}").select("key", "n")
    n_train, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    keys, numbers = _columns(_frequent(words, FREQUENT).select("key", "n"))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    grams = checkpointed(gram_scores(counts, docs))
    often, logs = _columns(_frequent(grams, FREQUENT_GRAMS).select("key", "log10"))
    model = spark.sparkContext.broadcast((keys[order], numbers[order], often.view(np.uint64), logs))
    unseen = -float(np.log10(n_train + vocabulary + 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, *often = model.value
        table = arrays.HashTable(*often)
        for batch in arrays.text_slices(batches, max_bytes=2 << 20):
            data, offsets = arrays.flat_bytes(batch.column("text"), lower=True)
            padded, places, ranges = _bytes_with_edges(data, offsets)
            grams = _grams(padded, places).view(np.uint64)
            scores, missing = table.get(grams)
            scores, gram_cuts = arrays.sums(scores, ranges), np.searchsorted(missing, ranges).astype(np.int32)
            tokens, ranges = _words(data, offsets)
            found = arrays.members(tokens, known)
            seen = np.zeros(len(tokens), dtype=np.int64)
            seen[found] = number[np.searchsorted(known, tokens[found])]
            n_tokens = np.diff(ranges) + 1
            base = arrays.sums(np.log10(seen + 1.0), ranges) + np.log10(ends + 1.0) + n_tokens * unseen
            rare = np.flatnonzero(seen == 0)
            cuts = np.searchsorted(rare, ranges).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens), pa.array(arrays.sums(seen > 0, ranges) + (ends > 0)),
                 pa.array(base), pa.array(scores), pa.array(np.maximum(np.diff(offsets), 1)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[rare].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(gram_cuts), pa.array(grams[missing].view(np.int64)))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "n_bytes", "rare", "rare_grams"])

    scored = checkpointed(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, n_bytes long, "
             "rare array<long>, rare_grams array<long>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    more = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain")))
    rest = (scored.select("row", F.explode("rare_grams").alias("key")).join(grams, "key")
            .groupBy("row").agg(F.sum("log10").alias("rest")))
    score = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare", "rare_grams").join(more, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def held_out(folds: int = 7, fold: int = 2) -> F.Column:
    """Whether a document is kept from training, by the checksum of its id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of all documents under models of those that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_documents(docs, docs.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
