"""Loading the input tables and finding a shared work folder.

Input tables are Parquet files named after the table (``dish_days.parquet``,
``tickets.parquet`` …) inside one folder. Library code always receives that
folder as an argument.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. A local-mode session
    without it gets a fresh temporary folder, registered as its checkpoint
    folder so later calls agree.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "jobs write intermediate tables and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="dishcast-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` of Hadoop for ``path``, which may lie in any store that Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail when one of the output paths exists, before anything is computed or written."""
    for path in paths:
        fs, p = hadoop_path(spark, path)
        if fs.exists(p):
            raise FileExistsError(f"{path} already exists")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path below the shared folder, for one run's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
