"""Frequency-ranked label indexes, pooled or per series.

A vocabulary maps each label of a column to its rank by frequency: the most
frequent label gets 0.0, then descending count, ties broken by the label's code
points ascending. Labels are compared after stripping outer white space.

Vocabularies are tables (``column_name, label, label_count, label_index`` plus
any series keys), so they can be saved, reloaded and applied to later batches.
Fitting is one aggregation: the label columns are unpivoted into
(column, label) pairs and counted with map-side partial aggregation, so the
shuffle carries one row per distinct label per task, not per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishcast.functions.parsing import trim_label
from dishcast.operators.cleaning import LABEL_COLUMNS
from dishcast.operators.sizing import broadcast_if_small

UNSEEN_MODES = ("null", "keep", "skip", "error")
# Largest pooled vocabulary (all columns together) sent whole to every task.
POOLED_BROADCAST_ROWS = 1_000_000
# Largest number of series whose label maps are sent whole to every task
# (a map row holds one entry per distinct label of the series, about 1 KB).
SERIES_BROADCAST_ROWS = 20_000


def fit_vocabulary(rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Count and rank the labels of ``columns``; separately per ``keys`` if given."""
    trimmed = rows.select(*keys, *[trim_label(c).alias(c) for c in columns])
    long = trimmed.unpivot(list(keys), list(columns), "column_name", "label")
    counts = long.where(F.col("label").isNotNull()).groupBy(*keys, "column_name", "label").agg(
        F.count(F.lit(1)).alias("label_count")
    )
    return rank_labels(counts, keys)


def rank_labels(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``label_index`` to (keys, column_name, label, label_count) rows.

    Ranks by count descending, ties by the label's code points ascending,
    from 0 within each column (and series). The window runs over one row per
    distinct label, so its partitions stay small however many rows were counted.
    """
    w = Window.partitionBy(*keys, "column_name").orderBy(F.desc("label_count"), F.asc("label"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def update_vocabulary(vocab: DataFrame, added: DataFrame, removed: DataFrame,
                      columns: Sequence[str] = LABEL_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """The vocabulary of a row set after rows were added to it and removed from it.

    ``vocab`` was fitted on the old rows (:func:`fit_vocabulary` output);
    ``added`` and ``removed`` hold the rows that changed. Counts are updated
    by the label counts of the changed rows alone and then re-ranked, which
    equals fitting again over the new row set without reading it.
    """
    def counts(rows: DataFrame, sign: int) -> DataFrame:
        fitted = fit_vocabulary(rows, columns, keys)
        return fitted.select(*keys, "column_name", "label", (F.col("label_count") * sign).alias("label_count"))

    delta = counts(added, 1).unionByName(counts(removed, -1))
    old = vocab.select(*keys, "column_name", "label", "label_count")
    merged = old.unionByName(delta).groupBy(*keys, "column_name", "label").agg(
        F.sum("label_count").alias("label_count"))
    return rank_labels(merged.where(F.col("label_count") > 0), keys)


def _check_unseen(on_unseen: str) -> None:
    if on_unseen not in UNSEEN_MODES:
        raise ValueError(f"on_unseen must be one of {UNSEEN_MODES}, got {on_unseen!r}")


def _finish_unseen(df: DataFrame, columns: Sequence[str], suffix: str, on_unseen: str,
                   sizes: dict[str, str]) -> DataFrame:
    """Apply the unseen-label policy to looked-up indexes.

    A label is unseen when it is not null but found no index. ``null`` leaves
    its index null, ``keep`` gives it the index after the last fitted label,
    ``skip`` drops the row and ``error`` fails the job.
    """
    out = df
    for c in columns:
        idx, unseen = f"{c}{suffix}", F.col(f"_lbl_{c}").isNotNull() & F.col(f"{c}{suffix}").isNull()
        if on_unseen == "keep":
            out = out.withColumn(idx, F.when(unseen, F.col(sizes[c]).cast("double")).otherwise(F.col(idx)))
        elif on_unseen == "skip":
            out = out.where(~unseen)
        elif on_unseen == "error":
            out = out.withColumn(idx, F.when(
                unseen, F.raise_error(F.concat(F.lit(f"unseen label in {c}: "), F.col(f"_lbl_{c}")))
            ).otherwise(F.col(idx)))
    return out


def apply_vocabulary(rows: DataFrame, vocab: DataFrame, columns: Sequence[str] = LABEL_COLUMNS,
                     suffix: str = "_idx", on_unseen: str = "null") -> DataFrame:
    """Add ``<column>_idx`` (DOUBLE) for each label column from a pooled vocabulary.

    Null labels give null. ``vocab`` is a saved or materialized vocabulary
    table (as :func:`fit_vocabulary` output written once). It is joined once
    per column, broadcast when its counted size allows, else by shuffle.
    """
    _check_unseen(on_unseen)
    small = broadcast_if_small(vocab.select("column_name", "label", "label_index"), POOLED_BROADCAST_ROWS,
                               stored=True)
    out = rows.withColumns({f"_lbl_{c}": trim_label(c) for c in columns})
    sizes = {}
    for c in columns:
        lookup = small.where(F.col("column_name") == c).select(
            F.col("label").alias(f"_lbl_{c}"), F.col("label_index").cast("double").alias(f"{c}{suffix}")
        )
        out = out.join(lookup, on=f"_lbl_{c}", how="left")
    if on_unseen == "keep":
        # One label count per column: as many values as label columns.
        fitted = {
            r["column_name"]: int(r["n"])
            for r in vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        for c in columns:
            sizes[c] = f"_n_{c}"
            out = out.withColumn(sizes[c], F.lit(fitted.get(c, 0)))
    out = _finish_unseen(out, columns, suffix, on_unseen, sizes)
    return out.drop(*[f"_lbl_{c}" for c in columns], *sizes.values())


def series_label_maps(vocab: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: ``_maps`` = column → (label → index), ``_sizes`` = column → label count.

    A series' maps hold one entry per distinct label, so their size is set by
    the label sets, not by the number of rows of the series.
    """
    per_col = vocab.groupBy(*keys, "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "label_index"))).alias("_m"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_col.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "_m"))).alias("_maps"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "_n"))).alias("_sizes"),
    )


def apply_series_vocabulary(rows: DataFrame, vocab: DataFrame, keys: Sequence[str],
                            columns: Sequence[str] = LABEL_COLUMNS, suffix: str = "_idx",
                            on_unseen: str = "null") -> DataFrame:
    """Add ``<column>_idx`` from each row's own series vocabulary.

    The per-series vocabularies (a saved or materialized table) are folded
    into one small map row per series and joined once on the series key;
    each index is then a map lookup.
    """
    _check_unseen(on_unseen)
    maps = broadcast_if_small(series_label_maps(vocab, keys), SERIES_BROADCAST_ROWS, stored=True)
    out = rows.withColumns({f"_lbl_{c}": trim_label(c) for c in columns}).join(maps, on=list(keys), how="left")
    cols, sizes = {}, {}
    for c in columns:
        cols[f"{c}{suffix}"] = F.try_element_at(
            F.try_element_at("_maps", F.lit(c)), F.col(f"_lbl_{c}")
        ).cast("double")
        sizes[c] = f"_n_{c}"
        cols[sizes[c]] = F.coalesce(F.try_element_at("_sizes", F.lit(c)), F.lit(0))
    out = _finish_unseen(out.withColumns(cols), columns, suffix, on_unseen, sizes)
    return out.drop("_maps", "_sizes", *[f"_lbl_{c}" for c in columns], *sizes.values())
