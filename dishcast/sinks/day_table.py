"""A table stored by day whose day ranges are replaced completely and at once.

Each write goes to a folder of its own (``write=<id>/day=<day>``). It counts
once its marker exists: an empty file below ``_writes`` whose name holds the
write's number and day range. Creating that file is one step, so readers see
either all of the old days or all of the new ones, and a write that failed
leaves nothing to read. A later write covers every day of its range, also days
for which it has no rows. Files of other days are never touched, and covered
ones stay for readers that started earlier.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishcast.sinks.tables import write_partitioned
from dishcast.tables import hadoop_path

_MARKERS = "_writes"


def _writes(spark: SparkSession, path: str) -> list[tuple[int, str, dt.date, dt.date]]:
    """(number, id, first day, last day) of every complete write, oldest first."""
    fs, folder = hadoop_path(spark, os.path.join(path, _MARKERS))
    if not fs.exists(folder):
        return []
    parts = [status.getPath().getName().split("_") for status in fs.listStatus(folder)]
    return sorted((int(n), name, dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for n, name, a, b in parts)


def _within(first: dt.date, last: dt.date) -> Column:
    return F.col("day").between(*(F.lit(day.isoformat()).cast("date") for day in (first, last)))


def replace_days(rows: DataFrame, path: str, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> None:
    """Make the rows of ``rows`` dated ``first`` to ``last`` the table's only rows of those days.

    By default all days are replaced. Rows without a day are left out. The
    table is created by its first write; one job may write at a time.
    """
    spark = rows.sparkSession
    number = max((n for n, *_ in _writes(spark, path)), default=0) + 1
    name = uuid.uuid4().hex
    own = rows.where(_within(first, last))
    write_partitioned(own, os.path.join(path, f"write={name}"), ["day"], mode="errorifexists")
    fs, marker = hadoop_path(spark, os.path.join(path, _MARKERS, f"{number:06d}_{name}_{first}_{last}"))
    fs.create(marker, False).close()


def live_ranges(writes: list[tuple[int, str, dt.date, dt.date]]) -> dict[str, list[tuple[dt.date, dt.date]]]:
    """The day ranges that each write of ``writes`` (oldest first) still provides; covered writes are left out.

    All ranges together are fewer than twice the writes.
    """
    free = [(dt.date.min, dt.date.max)]  # days that no later write covers
    live: dict[str, list[tuple[dt.date, dt.date]]] = {}
    one = dt.timedelta(days=1)
    for _, name, first, last in reversed(writes):
        left = []
        for a, b in free:
            start, end = max(a, first), min(b, last)
            if start > end:
                left.append((a, b))
                continue
            live.setdefault(name, []).append((start, end))
            if a < start:
                left.append((a, start - one))
            if end < b:
                left.append((end + one, b))
        free = left
    return live


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's current rows. Only writes that still provide days are listed, and only those days are scanned."""
    live = live_ranges(_writes(spark, path))
    if not live:
        return spark.createDataFrame([], schema)
    wanted = F.lit(False)
    for name, ranges in live.items():
        for first, last in ranges:
            wanted = wanted | ((F.col("write") == name) & _within(first, last))
    folders = [os.path.join(path, f"write={name}") for name in live]
    typed = StructType([*schema.fields]).add("write", "string")
    stored = spark.read.schema(typed).option("basePath", path).parquet(*folders)
    return stored.where(wanted).select(*schema.names)


def merge_writes(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write the current rows anew as one write, after which readers open none of the older ones.

    Run it now and then on a table with many small writes. Older files stay for
    readers that started earlier; they can be deleted once those have ended.
    """
    replace_days(read_days(spark, path, schema), path)
