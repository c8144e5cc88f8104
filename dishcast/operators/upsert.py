"""Keeping one current row per (store, dish, day) from repeated daily exports.

A day can be exported again later with another amount (a correction), and a
line can be delivered twice. The current row of a key is the one with the
latest ``exported_at``; among rows tied on it, the larger amount wins, nulls
last. The choice is an aggregate (the greatest ordering struct), so it
is the same whatever the order or batching of the input. A table that keeps
each key's export times also counts its versions right when rows come again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishcast.operators.cleaning import LABEL_COLUMNS, TEMP_COLUMNS, trimmed_labels, typed_temperatures

DAILY_KEY = ("store_id", "dish_id", "day")
DAILY_VALUES = (*LABEL_COLUMNS[:2], *TEMP_COLUMNS, *LABEL_COLUMNS[2:], "amount", "exported_at")
# Values that decide which row of a key is current.
PREFERRED_BY = ("exported_at", "amount")


def _preference():
    """Ordering struct: later export first, then non-null amount, then larger amount."""
    return F.struct("exported_at", F.col("amount").isNotNull().alias("_known"), "amount")


def _row(values: Sequence[str]):
    """A whole row in order of preference, each value once."""
    return F.struct(_preference().alias("_preference"), *[F.col(c) for c in values if c not in PREFERRED_BY])


def _values(values: Sequence[str]) -> list:
    return [F.col(f"_row._preference.{c}" if c in PREFERRED_BY else f"_row.{c}") for c in values]


def latest_daily_rows(valid_rows: DataFrame, keys: Sequence[str] = DAILY_KEY,
                      values: Sequence[str] | None = None, count_exports: bool = False) -> DataFrame:
    """One row per key: the preferred row's values plus ``versions``.

    ``versions`` counts input rows. With ``count_exports`` it counts different
    export times, which delivering rows again does not change, and ``exports``
    lists them, so that tables can be merged.

    ``valid_rows`` must already carry the key columns (see
    :func:`dishcast.operators.cleaning.valid_dish_rows`). Labels are trimmed and
    temperatures typed; among rows equal on the preference, the remaining
    columns break the tie so the result is deterministic.
    """
    typed = typed_temperatures(trimmed_labels(valid_rows))
    values = list(values or [c for c in DAILY_VALUES if c in typed.columns])
    row = _row(values)
    if not count_exports:
        agg = typed.groupBy(*keys).agg(F.max(row).alias("_row"), F.count(F.lit(1)).alias("versions"))
        return agg.select(*keys, *_values(values), "versions")
    # A day is exported a few times at most, so the times of a key stay a short list.
    agg = typed.groupBy(*keys).agg(F.max(row).alias("_row"), F.array_sort(F.collect_set("exported_at")).alias("exports"))
    return agg.select(*keys, *_values(values), F.size("exports").cast("bigint").alias("versions"), "exports")


def merge_latest(current: DataFrame, batch: DataFrame, keys: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Merge a batch of typed daily rows (with ``versions``) into a current table.

    Both inputs have the shape :func:`latest_daily_rows` returns. The result
    holds, per key, the preferred of the two rows and the summed versions —
    the same table that :func:`latest_daily_rows` gives over the union of the
    raw rows. Where both list their ``exports``, these are united and counted,
    so a row that is in both counts once.
    """
    listed = "exports" in current.columns
    values = [c for c in current.columns if c not in (*keys, "versions", "exports")]
    both = current.unionByName(batch.select(*current.columns))
    row = _row(values)
    agg = both.groupBy(*keys).agg(
        F.max(row).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("exports")))).alias("exports") if listed
        else F.sum("versions").alias("versions"),
    )
    if listed:
        agg = agg.withColumn("versions", F.size("exports").cast("bigint"))
    return agg.select(*keys, *_values(values), "versions", *(["exports"] if listed else []))
