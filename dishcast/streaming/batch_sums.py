"""Sums by key that a stream adds to, batch by batch, and that stay cheap to read.

Every micro-batch writes its own sums under its batch id; a batch replayed
after a failure replaces what it wrote before. Every ``FOLD_EVERY`` batches the
latest fold and the batches since then are added up into a new fold, so a
reader adds up one fold and a few batches, however long the stream has run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.tables import hadoop_path

FOLD_EVERY = 16


def _complete(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completely written folder below ``path``, in order."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    done = [n for n in names if fs.exists(hadoop_path(spark, os.path.join(path, n, "_SUCCESS"))[1])]
    return sorted(int(n.removeprefix("batch_id=")) for n in done)


def _parts(spark: SparkSession, path: str, before: int | None) -> list[str]:
    """Folders that together hold all sums of batches below ``before`` (None: of all batches)."""
    def written(kind: str) -> list[int]:
        return [n for n in _complete(spark, os.path.join(path, kind)) if before is None or n < before]

    fold = max(written("folds"), default=-1)
    parts = [os.path.join(path, "batches", f"batch_id={n}") for n in written("batches") if n > fold]
    return parts if fold < 0 else [os.path.join(path, "folds", f"batch_id={fold}"), *parts]


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each of ``keys``; sums keep their column's type, so that folds and batches read alike."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in rows.dtypes if c not in keys])


def add_sums(sums: DataFrame, path: str, batch_id: int, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> None:
    """Store a micro-batch's ``sums``, one row for each of ``keys``; call it from ``foreachBatch``."""
    own = os.path.join(path, "batches", f"batch_id={batch_id}")
    sums.write.mode("overwrite").parquet(own)
    if (batch_id + 1) % fold_every == 0:
        spark = sums.sparkSession
        parts = [*_parts(spark, path, batch_id), own]
        folded = _summed(spark.read.schema(sums.schema).parquet(*parts), keys)
        folded.write.mode("overwrite").parquet(os.path.join(path, "folds", f"batch_id={batch_id}"))


def read_sums(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The sums over all batches so far, one row for each of ``keys``."""
    parts = _parts(spark, path, None)
    if not parts:
        raise FileNotFoundError(f"no batch has been written to {path} yet")
    return _summed(spark.read.parquet(*parts), keys)
