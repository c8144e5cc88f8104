"""Reshaping sales tables: unpivot dish slots, calendar features, projections,
chronological splits and a repeatable preview.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishcast.functions.parsing import month0, parse_grouped_long, weekday0

CONTEXT_COLUMNS = (
    "date_text", "day_weather", "night_weather", "day_temp", "night_temp",
    "wind", "is_workday", "is_holiday",
)

# Per-dish training layout of 16 columns, all double, in the order the
# downstream training tables expect.
PER_DISH_LAYOUT = (
    "day_temp", "night_temp", "month0", "weekday0",
    "sum_3d", "mean_3d", "sum_7d", "mean_7d", "sum_15d", "mean_15d",
    "day_weather_idx", "night_weather_idx", "wind_idx", "is_workday_idx", "is_holiday_idx",
    "amount",
)
# Pooled training layout of 17 columns: the date first, then the same features.
POOLED_LAYOUT = ("day", *PER_DISH_LAYOUT)


def unpivot_pairs(wide: DataFrame, keep: Sequence[str] = ("file_name", "store_id", *CONTEXT_COLUMNS),
                  slots: int = 3, on_error: str = "null") -> DataFrame:
    """One row per (row, dish slot): ``slot``, ``dish`` and ``amount`` (BIGINT).

    The dish is a cell value, not a column name, so this is a generator over
    an array of (slot, dish, amount) structs rather than a column unpivot. Slot
    1's amount is text with thousands commas; the others are already numbers.
    Pairs with a null dish or amount are kept.
    """
    pairs = []
    for k in range(1, slots + 1):
        amount = F.col(f"amount{k}")
        if dict(wide.dtypes)[f"amount{k}"] == "string":
            amount = parse_grouped_long(amount, on_error=on_error)
        pairs.append(F.struct(
            F.lit(k).alias("slot"),
            F.col(f"dish{k}").alias("dish"),
            amount.cast("bigint").alias("amount"),
        ))
    return wide.select(*keep, F.inline(F.array(*pairs)))


def with_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    """Add ``month0`` (January 0) and ``weekday0`` (Sunday 0) of a DATE column."""
    return df.withColumns({"month0": month0(day), "weekday0": weekday0(day)})


def project_layout(df: DataFrame, layout: Sequence[str] = PER_DISH_LAYOUT,
                   as_double: bool = True) -> DataFrame:
    """Select ``layout`` in order, optionally cast to DOUBLE."""
    if as_double:
        return df.select(*[F.col(c).cast("double").alias(c) for c in layout])
    return df.select(*layout)


def split_by_day(df: DataFrame, cutoff: dt.date | str, day: str = "day") -> tuple[DataFrame, DataFrame]:
    """``(train, eval)``: days before ``cutoff`` and days from ``cutoff`` on.

    The cutoff day is the first evaluation day. Rows without a day are in
    neither part.
    """
    c = F.lit(cutoff).cast("date")
    return df.where(F.col(day) < c), df.where(F.col(day) >= c)


def label_split(df: DataFrame, cutoff: dt.date | str, day: str = "day", name: str = "split") -> DataFrame:
    """Add ``split`` = 'train' before the cutoff day, 'eval' from it on."""
    c = F.lit(cutoff).cast("date")
    return df.withColumn(
        name, F.when(F.col(day) < c, F.lit("train")).when(F.col(day) >= c, F.lit("eval"))
    )


def split_summary(train: DataFrame, evaluation: DataFrame, day: str = "day") -> DataFrame:
    """Row count and first and last day of each part."""
    def part(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
        ).select(F.lit(name).alias("split"), "rows", "first_day", "last_day")
    return part(train, "train").unionByName(part(evaluation, "eval"))


def top_rows(df: DataFrame, order: Sequence[str], n: int = 20, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    ``order`` lists the leading sort columns; every other column follows in
    name order so that the order is total and the result repeatable. All sort
    keys are ascending with nulls first. Spark plans this as a top-k sort that
    keeps only ``n`` rows per task before the final merge.
    """
    rest = [c for c in df.columns if c not in order]
    keys = [F.col(c).asc_nulls_first() for c in [*order, *rest]]
    top = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    return top.withColumn(rank_col, F.row_number().over(w))
