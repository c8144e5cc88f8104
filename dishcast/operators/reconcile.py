"""Making forecasts of a hierarchy add up: dishes to their store, stores to their city.

Of all forecasts that add up, :func:`reconcile` finds those with the least sum of
squared changes. A store's change is shared equally by its dishes, so a store with
n dishes acts like one forecast of weight 1 + 1/n, and the city's remaining gap is
split over the stores by the inverse of these weights. All of it is sums by store and
by city, which Spark aggregates partly before moving anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(leaves: DataFrame, groups: DataFrame, tops: DataFrame, group_keys: Sequence[str],
              top_keys: Sequence[str], base: str = "base") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add ``forecast`` to the rows of three levels, so that each level adds up to the next.

    ``leaves`` carry ``group_keys``, which include ``top_keys``; ``groups`` have
    one row per ``group_keys`` and ``tops`` one per ``top_keys``. Keys may
    include a day. Rows without a row above them, or groups and tops without
    a leaf, are left out. Forecasts may be negative.
    """
    below = leaves.groupBy(*group_keys).agg(F.sum(base).alias("_leaves"), F.count(F.lit(1)).alias("_n"))
    weight = 1 + 1 / F.col("_n")
    centred = groups.join(below, list(group_keys)).withColumn("_weight", weight).withColumn(
        "_centre", (F.col("_leaves") / F.col("_n") + F.col(base)) / F.col("_weight"))
    whole = centred.groupBy(*top_keys).agg(F.sum("_centre").alias("_centres"), F.sum(1 / F.col("_weight")).alias("_give"))
    gap = (F.col(base) - F.col("_centres")) / (1 + F.col("_give"))
    top = tops.join(whole, list(top_keys)).withColumn("_gap", gap).withColumn(
        "forecast", F.col("_centres") + F.col("_gap") * F.col("_give"))
    group = centred.join(top.select(*top_keys, "_gap"), list(top_keys)).withColumn(
        "forecast", F.col("_centre") + F.col("_gap") / F.col("_weight"))
    share = group.select(*group_keys, ((F.col("forecast") - F.col("_leaves")) / F.col("_n")).alias("_share"))
    leaf = leaves.join(share, list(group_keys)).withColumn("forecast", F.col(base) + F.col("_share"))
    return (leaf.select(*leaves.columns, "forecast"), group.select(*groups.columns, "forecast"),
            top.select(*tops.columns, "forecast"))
