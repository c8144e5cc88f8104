"""A keyed daily table kept current by merging export batches.

The table lives in numbered version folders below one path
(``version=000001``, ``version=000002`` …); each merge writes the next
version from the previous one and the batch, and records the batch id in a
small ``applied`` table inside the version. A batch whose id was already
applied is skipped, and rows that come again in another batch change nothing,
so deliveries may overlap. Readers always see a complete version (a failed
merge leaves no newer complete one).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.operators.upsert import DAILY_KEY, latest_daily_rows, merge_latest

_DONE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE)
        if name.startswith("version=") and fs.exists(done):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _version_path(path: str, v: int) -> str:
    return os.path.join(path, f"version={v:06d}")


def current_daily_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table, or None before the first merge."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return _rows(spark, _version_path(path, versions[-1]))


def _rows(spark: SparkSession, version: str) -> DataFrame:
    """A version's rows without the export times, which only merging needs."""
    return spark.read.parquet(os.path.join(version, "rows")).drop("exports")


def merge_batch(spark: SparkSession, path: str, batch_rows: DataFrame, batch_id: str) -> DataFrame:
    """Merge valid per-dish rows of one export batch into the daily table at ``path``.

    Returns the table after the merge. Re-applying a batch id returns the
    current table unchanged.
    """
    versions = _versions(spark, path)
    previous = _version_path(path, versions[-1]) if versions else None
    if previous:
        applied = spark.read.parquet(os.path.join(previous, "applied"))
        if applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return _rows(spark, previous)
    batch = latest_daily_rows(batch_rows, count_exports=True)
    if previous:
        merged = merge_latest(spark.read.parquet(os.path.join(previous, "rows")), batch, DAILY_KEY)
        applied_ids = spark.read.parquet(os.path.join(previous, "applied")).unionByName(
            spark.createDataFrame([(batch_id,)], "batch_id string"))
    else:
        merged = batch
        applied_ids = spark.createDataFrame([(batch_id,)], "batch_id string")
    target = _version_path(path, (versions[-1] + 1) if versions else 1)
    merged.write.mode("overwrite").parquet(os.path.join(target, "rows"))
    applied_ids.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "applied"))
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, _DONE)).close()
    return _rows(spark, target)
