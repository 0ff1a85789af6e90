"""Quality rules: fixed rules and boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.llm import arrays, boosted_trees
from epitally.session import table_path

WINDOW = 8
#: Share of quality documents that the trees may at most reject, measured on their sample.
CLEAN_LOSS = 0.002
#: The trees' features; the second entry is their direction (-1: more is never better).
FEATURES = {
    "words": 0, "word_length": 0, "symbols_per_word": -1, "repeat_share": -1, "dup_line_share": -1,
    "upper_share": -1, "digit_share": 0, "mark_share": 0, "bang_share": -1, "distinct_share": 0,
    "line_words": 0, "wide_share": 0,
}
STATISTICS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
              "n_repeat_words": "long", "features": "array<float>"}

_WHITE = " \t\n\v\f\r"


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _class("#*$%&|<>")
_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _class("0123456789")
_MARK = _class(".,;:?'\"()-")
_BANG = _class("!")


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(_WHITE)]
    return len(lines), len(lines) - len(set(lines))


def _repeat_words(words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Per text: words in windows that occur twice or more in it."""
    at = arrays.whole_runs(ranges, WINDOW)
    if len(at):
        text = np.repeat(np.arange(len(ranges) - 1, dtype=np.uint64), np.diff(ranges))
        runs = arrays.run_hashes(words, WINDOW)[at] ^ arrays.mixed(text[at], 7)
        at = at[arrays.members(runs, arrays.repeated(runs))]
    return arrays.sums(arrays.covered(at, WINDOW, len(words)), ranges)


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.flat_bytes(texts)
    starts, ends, ranges = arrays.word_spans(data, offsets)
    words = arrays.span_hashes(data, starts, ends)
    n_words = np.diff(ranges)
    repeated = _repeat_words(words, ranges)
    count = lambda mask: arrays.sums(mask, offsets)
    solid = ~arrays.SPACE[data]
    word_chars = count(solid & ((data & 0xC0) != 0x80))
    n_symbols = count(_SYMBOL[data])
    lines = np.array([_repeated_lines(x) for x in texts.to_pylist()], dtype=np.int64).reshape(-1, 2)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(ranges[:-1], ranges[1:])], dtype=np.int64)
    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(word_chars, 1)
    features = np.stack([
        n_words, word_chars * per_word, n_symbols * per_word, repeated * per_word,
        lines[:, 1] / np.maximum(lines[:, 0], 1), count(_UPPER[data]) * per_char, count(_DIGIT[data]) * per_char,
        count(_MARK[data]) * per_char, count(_BANG[data]) * per_word, distinct * per_word,
        n_words / np.maximum(lines[:, 0], 1), count(data >= 0xC0) * per_char], axis=1).astype(np.float32)
    return [n_words, word_chars, n_symbols, lines[:, 1], repeated, features]


def document_statistics(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS``, and with its text only if asked for.

    Works on whole texts.  A null text counts as one without words.  All other
    columns stay, but those with a statistic's name are replaced.
    """
    kept = docs.drop(*STATISTICS)
    names = [c for c in kept.columns if keep_text or c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            *numbers, features = _statistics(batch.column("text"))
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(x, pa.int64()) for x in numbers), flat],
                names=[*names, *STATISTICS])

    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in STATISTICS.items()))
    return kept.mapInArrow(run, T.StructType([*(kept.schema[c] for c in names), *added]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> tuple[boosted_trees.BoostedTrees, float] | None:
    """Trees that tell quality documents from junk, and the score below which a document is junk.

    Fitted on at most ``sample_rows`` labelled documents, those whose ids have
    the smallest hashes.  The threshold lets all but ``CLEAN_LOSS`` of the
    sample's quality documents pass, and is never above one half.  Returns
    None when the sample doesn't hold both classes.
    """
    picked = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))
    rows = (document_statistics(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
            .orderBy("doc_id", "quality").select("quality", "features").toPandas())
    truth = (rows["quality"] > 0).to_numpy(dtype=float)
    if len(set(truth)) < 2:
        return None
    features = np.stack(rows["features"].to_numpy())
    model = boosted_trees.fit(features, truth, list(FEATURES.values()))
    clean = np.sort(model.probability(features)[truth > 0])
    return model, float(min(0.5, clean[int(CLEAN_LOSS * len(clean))]))


def judge(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """``docs`` with its statistics and the verdict on each document.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in
    repeated passages.  ``kept``: false for those, else whether the trees'
    ``quality_score`` reaches their threshold.  Without usable labels the fixed
    rules decide alone.  A null or empty text fails.
    """
    fitted = fit_quality(docs, labels)
    judged = document_statistics(docs.drop("base_failed", "quality_score", "kept"), keep_text).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    if fitted is None:
        return judged.withColumn("quality_score", F.lit(1.0)).withColumn("kept", ~F.col("base_failed")).drop("features")
    model, threshold = fitted

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(features.to_numpy())) if len(features) else [])

    return (judged.withColumn("quality_score", score("features"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold)).drop("features"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics and the verdict for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return judge(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    return judge(packed, labels, keep_text=True).where("kept").select(
        *(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))
