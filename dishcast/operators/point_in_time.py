"""Lagged statistics as they were known when each day began.

A day's value can be exported late, or again with a correction. Frames over the
final values then hold what no forecast could know. Here each value counts from
the first day that knew its export until the next export took its place.

Most values are known before any frame reaches them. They go through range
frames as in :mod:`dishcast.operators.history`. A value that comes or changes
later adds its difference to the few later days whose frames hold it, so only
late exports cost extra rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishcast.operators.history import DEFAULT_HORIZONS, stat_columns


def point_in_time_stats(rows: DataFrame, keys: Sequence[str], day: str = "day", value: str = "amount",
                        exported_at: str = "exported_at", horizons: Sequence[int] = DEFAULT_HORIZONS,
                        gap_days: int = 1, hours_before: int = 0, future_days: bool = False) -> DataFrame:
    """One row per series and day D with lagged sums and means of the values known for D.

    D knows the exports made before ``hours_before`` hours ahead of its first
    minute. Of a day's known rows the latest export counts; ties go to the
    larger value, null being the smallest. ``sum_Nd`` and ``mean_Nd`` cover the
    non-null values of days D-N-gap … D-1-gap; D is left out when its shortest
    frame holds no known row. ``value`` is D's own, chosen alike from all
    exports. With ``future_days``, days without a row of their own come out
    too, with a null ``value``. Rows with a null key, day or export time are
    left out.
    """
    horizons = sorted(horizons)
    near, reach = 1 + gap_days, horizons[-1] + gap_days
    valid = rows
    for name in [*keys, day, exported_at]:
        valid = valid.where(F.col(name).isNotNull())
    known_from = F.date_add(F.to_date(F.col(exported_at) + F.make_dt_interval(hours=F.lit(hours_before))), 1)
    # All exports that every frame knows count as one version, which leaves one row for most days.
    best = F.max(F.struct(F.col(exported_at), F.col(value).isNotNull(), F.col(value).cast("double").alias("value")))
    versions = valid.groupBy(*keys, day, F.greatest(F.date_add(day, near), known_from).alias("_since")).agg(best.alias("_best"))

    in_order = Window.partitionBy(*keys, day).orderBy("_since")
    steps = versions.repartition(*keys).select(
        *keys, F.col(day).alias("_day"), "_since", F.col("_best.value").alias("_new"),
        F.lag("_best.value").over(in_order).alias("_old"), F.lag(F.lit(1)).over(in_order).isNull().alias("_first"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("_last"),
    ).withColumns({
        "_sum": F.coalesce("_new", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0)),
        "_count": F.col("_new").isNotNull().cast("int") - F.col("_old").isNotNull().cast("int"),
        "_rows": F.col("_first").cast("int"),
        "_late": F.col("_since") > F.date_add("_day", near),
    })

    def event(at, own, counts, late):
        """What one version adds to one day: its frames' values, and late changes for each horizon."""
        fields = [at.alias("_at"), own.alias("_own"), F.when(own, F.col("_new")).alias("_value")]
        fields += [F.when(counts, F.col(c)).otherwise(0).alias(f"{c}_in") for c in ("_sum", "_count", "_rows")]
        for n in horizons:
            inside = late & (at <= F.date_add("_day", n + gap_days))
            fields += [F.when(inside, F.col(c)).otherwise(0).alias(f"{c}_{n}") for c in ("_sum", "_count", "_rows")]
        return F.struct(*fields)

    no, last_day = F.lit(False), F.date_add("_day", reach)
    events = [F.array(event(F.col("_day"), F.col("_last"), ~F.col("_late"), no))]
    span = F.when(F.col("_late") & (F.col("_since") <= last_day), F.sequence("_since", last_day)).otherwise(F.array().cast("array<date>"))
    events.append(F.transform(span, lambda at: event(at, no, no, F.lit(True))))
    if future_days:
        events.append(F.array(*[event(F.date_add("_day", near + k), no, no, no) for k in range(horizons[0])]))
    by_day = steps.select(*keys, F.inline(F.concat(*events)))
    # Frames take all events of a day together, so events need not be summed by day before.
    series = Window.partitionBy(*keys).orderBy(F.unix_date("_at"))
    today, totals = series.rangeBetween(0, 0), {}
    for n in horizons:
        frame = series.rangeBetween(-(n + gap_days), -near)
        for c in ("_sum", "_count", "_rows"):
            totals[f"{c}_{n}"] = F.coalesce(F.sum(f"{c}_in").over(frame), F.lit(0)) + F.sum(f"{c}_{n}").over(today)
    if future_days:  # a day without a row of its own comes out by its first event
        totals["_own"] = F.col("_own") | (~F.max("_own").over(today) & ~F.lag("_at").over(series).eqNullSafe(F.col("_at")))
    framed = by_day.withColumns(totals).where(F.col("_own") & (F.col(f"_rows_{horizons[0]}") > 0))
    stats = {}
    for n in horizons:
        some = F.col(f"_count_{n}") > 0
        stats[f"sum_{n}d"] = F.when(some, F.col(f"_sum_{n}"))
        stats[f"mean_{n}d"] = F.when(some, F.col(f"_sum_{n}") / F.col(f"_count_{n}"))
    return framed.withColumns(stats).select(
        *keys, F.col("_at").alias(day), F.col("_value").alias(value), *stat_columns(horizons))
