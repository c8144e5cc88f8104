"""A keyed table stored as versions that hold only what changed.

Version 0 holds all rows. Each later one holds the keys whose rows it replaces
and their new rows, so its size follows the change and not the table. Reading
puts the versions together; every earlier one stays readable. ``fold`` writes
the latest state as a table of its own, which keeps the number of versions that
a reader has to join small.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.tables import hadoop_path


def _version(path: str, number: int, part: str) -> str:
    return os.path.join(path, f"version={number:06d}", part)


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the last complete version, or -1 before the first."""
    number = 0
    while True:
        # Rows are written last, and their success marker after them.
        fs, marker = hadoop_path(spark, os.path.join(_version(path, number, "rows"), "_SUCCESS"))
        if not fs.exists(marker):
            return number - 1
        number += 1


def write_version(rows: DataFrame, path: str, replaced: DataFrame | None = None) -> int:
    """Add a version in which ``rows`` take the place of all rows with a key in ``replaced``; return its number.

    The first version takes no ``replaced``. One job may write at a time; what
    a failed one left is written anew.
    """
    number = latest_version(rows.sparkSession, path) + 1
    if (number == 0) != (replaced is None):
        raise ValueError("the first version holds all rows, and only later ones replace keys")
    if replaced is not None:
        replaced.write.mode("overwrite").parquet(_version(path, number, "replaced"))
    rows.write.mode("overwrite").parquet(_version(path, number, "rows"))
    return number


def read_version(spark: SparkSession, path: str, keys: Sequence[str], number: int | None = None) -> DataFrame:
    """The whole table as of version ``number``, by default the latest."""
    last = latest_version(spark, path) if number is None else number
    table = spark.read.parquet(_version(path, 0, "rows"))
    for k in range(1, last + 1):
        replaced = spark.read.parquet(_version(path, k, "replaced"))
        table = table.join(replaced, list(keys), "left_anti").unionByName(read_change(spark, path, k))
    return table


def read_change(spark: SparkSession, path: str, number: int) -> DataFrame:
    """The rows that version ``number`` brought."""
    return spark.read.parquet(_version(path, number, "rows"))


def read_compared(spark: SparkSession, path: str, keys: Sequence[str], number: int) -> DataFrame:
    """The whole table as of version ``number`` > 0; ``changed`` tells rows that are new or differ from the version before.

    Only keys that the version replaced can have changed, so the earlier table
    is joined once, with what the version brought. Keys are unique.
    """
    before = read_version(spark, path, keys, number - 1)
    values = F.struct(*[F.col(c) for c in before.columns if c not in keys])
    replaced = spark.read.parquet(_version(path, number, "replaced")).select(*keys)
    brought = replaced.join(read_change(spark, path, number).select(*keys, values.alias("_new")), list(keys), "full_outer")
    both = before.select(*keys, values.alias("_old")).join(brought.withColumn("_replaced", F.lit(True)), list(keys), "full_outer")
    kept = F.col("_replaced").isNull()
    return both.where(kept | F.col("_new").isNotNull()).select(
        *keys, F.when(kept, F.col("_old")).otherwise(F.col("_new")).alias("_row"),
        (~kept & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed")).select(*keys, "_row.*", "changed")


def fold(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> None:
    """Write the latest state to ``target`` as the first version of a new table."""
    write_version(read_version(spark, path, keys), target)
