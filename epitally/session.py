"""Session set-up and the shared folder used for lineage cuts and job tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "epitally", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    On a cluster the master and resources come from ``spark-submit``; the
    settings here only fix semantics (ANSI arithmetic, UTC) and turn on
    adaptive execution so that shuffle partition counts and skewed joins are
    re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only when it is unset and Spark
    runs in local mode is a private temporary folder created and registered;
    on a cluster an unset folder is an error, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="epitally-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one table of one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/epitally-{uuid.uuid4().hex[:12]}/{name}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of the parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"



def checkpointed(df):
    """``df`` written to the checkpoint folder (reliable, survives executor loss), lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
