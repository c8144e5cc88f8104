"""Lagged trailing statistics and sliding-window totals of daily series.

A *series* is a set of key columns (for example ``store_id, dish_id``) plus a
DATE column. "The last N days" of day D means the days D-N-1 … D-2: today and
yesterday are left out, because yesterday's sales are not known when the
forecast for today is made.

Plan shape
----------
Rows are first reduced to one row per (series, day) holding the sum, the
non-null count and the row count of the value. Partial aggregation happens
before the shuffle, so repeated rows or a hot series never travel whole. The
lagged statistics are range-frame windows over those daily rows (one sort per
series, all horizons in one ``Window`` node), and per-row outputs join the
daily features back on (series, day). A range frame, unlike a row frame, is
correct when days are missing or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HORIZONS = (3, 7, 15)

# Columns of a daily totals table: sum, non-null count and row count of the value.
DAILY_SUM, DAILY_NONNULL, DAILY_ROWS = "_sum", "_nonnull", "_rows"
_S, _C, _R, _DN = DAILY_SUM, DAILY_NONNULL, DAILY_ROWS, "_daynum"


def daily_totals(rows: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """One row per (keys, day): sum, non-null count and row count of ``value``."""
    return rows.groupBy(*keys, day).agg(
        F.sum(value).alias(_S),
        F.count(value).alias(_C),
        F.count(F.lit(1)).alias(_R),
    )


def _series_window(keys: Sequence[str]):
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(_DN)


def lagged_from_daily(daily: DataFrame, keys: Sequence[str], day: str,
                      horizons: Sequence[int] = DEFAULT_HORIZONS, gap_days: int = 1,
                      keep_empty: bool = False) -> DataFrame:
    """Add ``sum_Nd``/``mean_Nd`` to daily totals (see :func:`daily_totals`).

    The frame for horizon N covers days D-N-gap … D-1-gap. ``mean_Nd`` divides
    by the number of non-null values, not by N. Unless ``keep_empty``, a day
    whose shortest frame holds no row is dropped (a frame of null values keeps
    the day, with null statistics).
    """
    horizons = sorted(horizons)
    base = _series_window(keys)
    d = daily.withColumn(_DN, F.unix_date(F.col(day)))
    cols: dict[str, Column] = {}
    for n in horizons:
        frame = base.rangeBetween(-(n + gap_days), -(1 + gap_days))
        total = F.sum(_S).over(frame)
        nonnull = F.sum(_C).over(frame)
        cols[f"sum_{n}d"] = total
        cols[f"mean_{n}d"] = F.try_divide(total.cast("double"), nonnull)
        if "_in_frame" not in cols:
            cols["_in_frame"] = F.sum(_R).over(frame)
    out = d.withColumns(cols)
    if not keep_empty:
        out = out.where(F.col("_in_frame") > 0)
    return out.drop(_DN, "_in_frame")


def stat_columns(horizons: Sequence[int] = DEFAULT_HORIZONS) -> list[str]:
    out = []
    for n in sorted(horizons):
        out += [f"sum_{n}d", f"mean_{n}d"]
    return out


def trailing_stats(rows: DataFrame, keys: Sequence[str], day: str = "day", value: str = "amount",
                   horizons: Sequence[int] = DEFAULT_HORIZONS, gap_days: int = 1,
                   keep_empty: bool = False) -> DataFrame:
    """Add lagged sums and means of ``value`` to every row of every series.

    Rows with a null key or day are left out (they belong to no series). Each
    remaining row keeps all its columns and gains ``sum_Nd`` and ``mean_Nd`` per
    horizon; repeated rows all count and all stay.
    """
    valid = rows
    for k in [*keys, day]:
        valid = valid.where(F.col(k).isNotNull())
    daily = daily_totals(valid, keys, day, value)
    feats = lagged_from_daily(daily, keys, day, horizons, gap_days, keep_empty)
    feats = feats.select(*keys, day, *stat_columns(horizons))
    how = "left" if keep_empty else "inner"
    return valid.join(feats, on=[*keys, day], how=how)


def lagged_unique_days(daily: DataFrame, keys: Sequence[str], day: str = "day", value: str = "amount",
                       horizons: Sequence[int] = DEFAULT_HORIZONS, gap_days: int = 1) -> DataFrame:
    """Lagged stats of a table that already has one row per (keys, day).

    Each row keeps its columns and gains ``sum_Nd``/``mean_Nd``; rows whose
    shortest frame holds no row are dropped. No aggregation or join is
    needed: the table is its own daily totals, so the plan is one window.
    """
    valid = daily
    for k in [*keys, day]:
        valid = valid.where(F.col(k).isNotNull())
    totals = valid.withColumns({
        _S: F.col(value), _C: F.col(value).isNotNull().cast("bigint"), _R: F.lit(1).cast("bigint"),
    })
    return lagged_from_daily(totals, keys, day, horizons, gap_days).drop(_S, _C, _R)


def trailing_stats_by_day(rows: DataFrame, keys: Sequence[str], day: str = "day",
                          value: str = "amount", horizons: Sequence[int] = DEFAULT_HORIZONS,
                          gap_days: int = 1) -> DataFrame:
    """One row per (keys, day) with ``rows`` (input rows that day) and lagged stats.

    With no keys the whole table is one series; the window then runs over one
    row per calendar day, which stays small however many rows a day has.
    """
    valid = rows
    for k in [*keys, day]:
        valid = valid.where(F.col(k).isNotNull())
    daily = daily_totals(valid, keys, day, value)
    feats = lagged_from_daily(daily, keys, day, horizons, gap_days)
    return feats.select(*keys, day, F.col(_R).alias("rows"), *stat_columns(horizons))


def next_day_features(rows: DataFrame, keys: Sequence[str], day: str = "day", value: str = "amount",
                      days_ahead: Sequence[int] = (1, 2), horizons: Sequence[int] = DEFAULT_HORIZONS,
                      gap_days: int = 1) -> DataFrame:
    """Lagged stats for the days right after each series' last day.

    These are the rows a forecaster scores: day L+k for each k in ``days_ahead``,
    where L is the series' last day. Days whose shortest frame is empty are left
    out.
    """
    valid = rows
    for k in [*keys, day]:
        valid = valid.where(F.col(k).isNotNull())
    daily = daily_totals(valid, keys, day, value).withColumn("_probe", F.lit(False))
    last = daily.groupBy(*keys).agg(F.max(day).alias("_last"))
    probes = last.select(
        *keys,
        F.explode(F.array(*[F.date_add("_last", k) for k in days_ahead])).alias(day),
    ).select(
        *keys, day,
        F.lit(None).cast("double").alias(_S), F.lit(0).cast("bigint").alias(_C),
        F.lit(0).cast("bigint").alias(_R), F.lit(True).alias("_probe"),
    )
    both = daily.withColumn(_S, F.col(_S).cast("double")).unionByName(probes)
    feats = lagged_from_daily(both, keys, day, horizons, gap_days)
    return feats.where("_probe").select(*keys, day, *stat_columns(horizons))


def sliding_totals(rows: DataFrame, keys: Sequence[str], day: str = "day", value: str = "amount",
                   horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Totals over every non-empty window of N calendar days, stepping one day.

    One row per (keys, n_days, window_start) whose window [start, start+N)
    holds a row: ``window_end`` (exclusive), ``feature_day`` = end + 1 day (the
    day these totals describe under the lag rule), ``rows``, ``total`` and
    ``mean`` (over non-null values). Windows reaching past the last day are
    included, since they feed forecasts of days after the data ends.

    A window belongs to the first day with rows in it. From there, running
    totals over the next days, one for each length, serve the windows of all
    horizons, so a task sorts its daily totals and keeps no table of windows.
    """
    valid = rows
    for k in [*keys, day]:
        valid = valid.where(F.col(k).isNotNull())
    daily = daily_totals(valid, keys, day, value).withColumn(_DN, F.unix_date(F.col(day)))
    series = _series_window(keys)
    ahead = {}
    for length in range(max(horizons)):
        frame = series.rangeBetween(0, length)
        ahead |= {f"{c}_{length}": F.sum(c).over(frame) for c in (_R, _S, _C)}
    framed = daily.withColumns({"_gap": F.col(_DN) - F.lag(_DN).over(series), **ahead})
    # A window that starts k days earlier is this day's own if no other day lies between.
    windows = F.array(*[
        F.struct(F.lit(n).alias("n_days"), F.lit(k).alias("_offset"),
                 *[F.col(f"{c}_{n - 1 - k}").alias(name) for c, name in ((_R, "rows"), (_S, "total"), (_C, "_n"))])
        for n in sorted(horizons) for k in range(n)
    ])
    own = framed.select(*keys, day, "_gap", F.inline(windows)).where(F.col("_gap").isNull() | (F.col("_offset") < F.col("_gap")))
    return own.withColumn("window_start", F.date_sub(F.col(day), F.col("_offset"))).select(
        *keys, "n_days", "window_start",
        F.date_add("window_start", F.col("n_days")).alias("window_end"),
        F.date_add("window_start", F.col("n_days") + 1).alias("feature_day"),
        "rows", "total",
        F.try_divide(F.col("total").cast("double"), F.col("_n")).alias("mean"),
    )


def attach_window_totals(rows: DataFrame, windows: DataFrame, keys: Sequence[str], day: str = "day",
                         horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Attach sliding-window totals (see :func:`sliding_totals`) to rows by equi-joins.

    For each horizon N the window whose ``feature_day`` is the row's day is
    joined on (keys, day): its total and mean become ``sum_Nd`` and
    ``mean_Nd``. The joins are inner, so a row without a non-empty 3-day
    window is dropped, and longer windows always exist when the shortest does.
    This is the join form of :func:`trailing_stats` and returns the same rows.
    """
    out = rows
    for n in sorted(horizons):
        w = windows.where(F.col("n_days") == n).select(
            *keys, F.col("feature_day").alias(day),
            F.col("total").alias(f"sum_{n}d"), F.col("mean").alias(f"mean_{n}d"))
        out = out.join(w, [*keys, day], "inner")
    return out


def recent_history(daily: DataFrame, keys: Sequence[str], span: int, day: str = "day",
                   value: str = "amount") -> DataFrame:
    """Each series' values of its last ``span`` days as an array, oldest first.

    ``daily`` has one row per (keys, day). Returns ``keys``, ``_last`` (the
    series' last day) and ``_hist``: slot i holds the value of day
    ``_last - span + 1 + i``, null for a missing day or a null value. The
    last day comes from a window over each series, so the daily rows are
    shuffled once by series and the grouping reuses that partitioning; each
    series keeps at most ``span`` entries.
    """
    last = F.max(day).over(Window.partitionBy(*keys)) if keys else F.max(day).over(Window.partitionBy())
    recent = daily.withColumn("_last", last).where(F.col(day) > F.date_sub("_last", span))
    by_slot = recent.groupBy(*keys, "_last").agg(F.map_from_entries(F.collect_list(F.struct(
        F.datediff(F.col(day), F.col("_last")) + (span - 1), F.col(value).cast("double")
    ))).alias("_by_slot"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda i: F.try_element_at("_by_slot", i))
    return by_slot.select(*keys, "_last", slots.alias("_hist"))
