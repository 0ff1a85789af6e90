"""Keyed tables on files, updated batch by batch.

A table is a folder of numbered versions, each partitioned by one column (for
example the date).  An upsert reads only the partitions a batch touches,
merges them with the batch by key and writes them as a new version, so the
cost of a batch follows the batch, not the table.  Readers take each partition
from the last finished version that holds it.  Nothing is overwritten: a job
that stops while it writes leaves an unfinished version, which readers pass
over.  Superseded partitions stay until the owner of the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(p) or [])


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """Each partition's folder in the last finished version that holds the partition."""
    finished = {marker.rsplit("/", 2)[1] for marker in _matching(spark, f"{path}/version=*/_SUCCESS")}
    latest = {}
    for folder in _matching(spark, f"{path}/version=*/*=*"):
        _, version, partition = folder.rsplit("/", 2)
        if version in finished:
            latest[partition] = folder
    return list(latest.values())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    return spark.read.option("basePath", path).parquet(*_current_folders(spark, path)).drop("version")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a pattern matching exactly one file."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def upsert(spark: SparkSession, path: str, batch: DataFrame, partition: str,
           merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the table at ``path``, writing only the partitions it touches.

    ``merge`` reduces the union of old and new rows to one row per key; it
    must be idempotent so that a replayed batch changes nothing.
    """
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if not touched:
        return
    combined = batch
    if _current_folders(spark, path):
        old = read_table(spark, path).filter(F.col(partition).isin(touched)).select(*batch.columns)
        combined = old.unionByName(batch)
    begun = _matching(spark, f"{path}/version=*")
    number = int(begun[-1].rsplit("=", 1)[1]) + 1 if begun else 1
    merge(combined).write.partitionBy(partition).parquet(f"{path}/version={number:012d}")


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write a batch's rows to their own folder; a replay of the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
