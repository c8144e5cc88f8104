"""Exact k-th smallest values of any number of groups, however large one of them is.

Equal values are counted before they are moved. The counts are dealt over ranges
of (group, value); totals by range tell how many values lie before each, so a
running count never leaves its range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishcast.operators.sizing import materialize


def order_statistics(rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column]) -> DataFrame:
    """One row per group: ``n``, its non-null values, and for each name in ``ranks`` the value of that rank.

    A rank counts from 1 and may depend on the column ``n``. Ranks outside
    1 … n give null. Groups without a non-null value, or with a null key, have
    no row.
    """
    known = rows.where(F.col(value).isNotNull())
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    counts = known.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(tasks, *keys, "_value").withColumn("_range", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_total")).select(
        *keys, "_range", F.sum("_total").over(group).alias("n"),
        F.coalesce(F.sum("_total").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    running = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    placed = ranged.join(totals, [*keys, "_range"]).withColumn("_upto", running)
    return placed.groupBy(*keys, "n").agg(*[
        F.max(F.when((rank > F.col("_upto") - F.col("_n")) & (rank <= F.col("_upto")), F.col("_value"))).alias(name)
        for name, rank in ranks.items()])


def share_rank(tenths: int) -> Column:
    """The rank of the value that ``tenths`` tenths of a group do not exceed: n * tenths / 10, rounded up."""
    return F.floor((F.col("n") * tenths + 9) / 10)
