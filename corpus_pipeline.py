"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.llm import jaccard_join, line_dedup, mixing, packing, quality
from epitally.session import run_folder, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality.keep_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that an earlier document has go."""
    return line_dedup.keep_first_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard_join.keep_one_of_each(docs)


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are sampled or repeated to their target weights."""
    return mixing.repeat_to_weights(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are tokenised and packed into sequences."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source weights", source_weights),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"stage_{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
