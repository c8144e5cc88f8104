"""Training tables for demand forecasting, pooled over stores or per dish series.

Two end-to-end jobs:

* **Pooled** (wide store files): unpivot the three dish slots, clean, add
  calendar features and lagged 3-, 7- and 15-day statistics per (store,
  item), index the five label columns with one vocabulary fitted over all kept
  rows, and split at a cutoff day.
* **Per dish** (one file per dish): the same per (store, dish) series, with a
  separate label vocabulary for every series, all numbers as doubles.

Each job is a chain of DataFrame transformations planned as one Spark job per
output; :func:`run_pooled_job` and :func:`run_per_dish_job` are the entry
points that read the delimited files and write the tables. The query
functions read the same raw rows from Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.functions.parsing import (
    parse_cn_date,
    parse_signed_int,
    store_id_from_path,
    trim_label,
)
from dishcast.operators.cleaning import LABEL_COLUMNS, drop_header_rows, valid_dish_rows
from dishcast.operators.encoding import apply_series_vocabulary, apply_vocabulary, fit_vocabulary
from dishcast.operators.history import trailing_stats
from dishcast.operators.shaping import (
    PER_DISH_LAYOUT,
    POOLED_LAYOUT,
    label_split,
    project_layout,
    split_by_day,
    split_summary,
    top_rows,
    unpivot_pairs,
    with_calendar,
)
from dishcast.operators.sizing import materialize
from dishcast.plans.history_queries import SERIES, STATS
from dishcast.plans.sql_parts import (
    VALID_DISH_ROWS,
    celsius_int,
    cn_day,
    grouped_bigint,
    index_joins,
    trimmed,
    vocab_sql,
)
from dishcast.sinks.tables import write_partitioned
from dishcast.sources.delimited import scan_dish_files, scan_wide_files
from dishcast.tables import fresh_dir, read_table, refuse_existing

CUTOFF = dt.date(2019, 8, 1)
POOLED_KEYS = ("store_id", "item")
INDEXES = tuple(f"{c}_idx" for c in LABEL_COLUMNS)
POOLED_COLUMNS = (
    "store_id", "item", "day", "day_temp", "night_temp", "month0", "weekday0", *STATS,
    *INDEXES, "amount", "split",
)
PER_DISH_COLUMNS = ("store_id", "dish_id", "day", *PER_DISH_LAYOUT[:4], *STATS, *INDEXES, "amount", "split")
# Tables that a training job writes below its output folder.
OUTPUTS = ("train", "eval", "vocabulary")
# Features packed for the demand model, in order.
MODEL_FEATURES = ("is_workday_idx", "is_holiday_idx", *STATS)


def _context(on_error: str = "null") -> list:
    """Typed temperatures and the label columns, as they go into the feature rows."""
    return [
        parse_signed_int("day_temp", on_error=on_error).alias("day_temp"),
        parse_signed_int("night_temp", on_error=on_error).alias("night_temp"),
        *[F.col(c) for c in LABEL_COLUMNS],
    ]


def pooled_features(wide: DataFrame, cutoff: dt.date = CUTOFF, fit_on_train_only: bool = False,
                    on_error: str = "null") -> tuple[DataFrame, DataFrame]:
    """``(rows, vocabulary)`` of the pooled training table from raw wide rows.

    ``wide`` has ``store_id`` and the 14 file columns. Rows without an item or
    a valid day are dropped, as are rows whose 3-day frame is empty. The label
    vocabulary is fitted over the kept rows of both splits, or with
    ``fit_on_train_only`` over the training days alone (evaluation labels it
    has not seen then index to null), and materialized. Malformed dates,
    temperatures and amounts become null, or fail the job with
    ``on_error='raise'``.
    """
    rows = pooled_rows(wide, on_error)
    # Written once: both the vocabulary fit and the indexed output read it.
    feats = materialize(trailing_stats(rows, POOLED_KEYS, "day", "amount"))
    fit_rows = split_by_day(feats, cutoff)[0] if fit_on_train_only else feats
    vocab = materialize(fit_vocabulary(fit_rows, LABEL_COLUMNS))
    return pooled_output(feats, vocab, cutoff), vocab


def pooled_rows(wide: DataFrame, on_error: str = "null") -> DataFrame:
    """Cleaned (store, item, day) rows of raw wide rows, before lagged statistics.

    Header rows are skipped, each row yields its three (dish, amount) slots,
    and slots without an item or a valid day are dropped. Repeated rows stay.
    """
    pairs = unpivot_pairs(drop_header_rows(wide), keep=("store_id", "date_text", "day_temp", "night_temp",
                                                         *LABEL_COLUMNS), on_error=on_error)
    rows = pairs.select(
        "store_id", trim_label("dish").alias("item"), parse_cn_date("date_text", on_error=on_error).alias("day"),
        *_context(on_error), "amount",
    ).where(F.col("item").isNotNull() & F.col("day").isNotNull())
    return with_calendar(rows)


def pooled_output(feats: DataFrame, vocab: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Pooled feature rows with label indexes from ``vocab`` and the split, in the table's layout."""
    indexed = apply_vocabulary(feats, vocab, LABEL_COLUMNS)
    return label_split(indexed, cutoff).select(
        *[F.col(c).cast("int") if c in ("month0", "weekday0") else F.col(c) for c in POOLED_COLUMNS])


def per_dish_features(dish_rows: DataFrame, cutoff: dt.date = CUTOFF,
                      on_error: str = "null") -> tuple[DataFrame, DataFrame]:
    """``(rows, vocabulary)`` of the per-dish training tables from raw per-dish rows.

    ``dish_rows`` has ``file_name``, ``store_id`` and the 9 file columns; the
    dish comes from the file path. Labels are indexed with each series' own
    vocabulary, fitted over its kept rows. Malformed dates and temperatures
    become null, or fail the job with ``on_error='raise'``.
    """
    valid = valid_dish_rows(drop_header_rows(dish_rows), on_error=on_error)
    rows = with_calendar(valid.select(*SERIES, "day", *_context(on_error), "amount"))
    # Written once: both the vocabulary fit and the indexed output read it.
    feats = materialize(trailing_stats(rows, SERIES, "day", "amount"))
    vocab = materialize(fit_vocabulary(feats, LABEL_COLUMNS, keys=SERIES))
    indexed = apply_series_vocabulary(feats, vocab, SERIES, LABEL_COLUMNS)
    out = label_split(indexed, cutoff).select(
        *SERIES, "day",
        *[F.col(c).cast("double").alias(c) for c in PER_DISH_COLUMNS if c not in (*SERIES, "day", "split")],
        "split",
    )
    return out, vocab


def pooled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled training rows from the wide daily store table, split at 2019-08-01."""
    return pooled_features(read_table(spark, folder, "wide_days"))[0]


def per_dish_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dish training rows with per-series label indexes, split at 2019-08-01."""
    return per_dish_features(read_table(spark, folder, "dish_days"))[0]


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dish training rows in the 16-column all-double layout, in its order."""
    rows = per_dish_training_sets(spark, folder).where(F.col("split") == "train")
    return project_layout(rows, PER_DISH_LAYOUT, as_double=True)


def pooled_feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """All pooled training rows in the 17-column layout, whole numbers as such."""
    return project_layout(pooled_training_set(spark, folder), POOLED_LAYOUT, as_double=False)


def write_split(train: DataFrame, evaluation: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: tuple[str, ...] = ()) -> tuple[str, str]:
    """Write train and eval as two Parquet tables under ``path``; return their paths.

    With ``partition_by``, rows are gathered by those columns first, so a
    partition gets few files however many tasks made its rows.
    """
    paths = os.path.join(path, "train"), os.path.join(path, "eval")
    for df, p in zip((train, evaluation), paths):
        if partition_by:
            write_partitioned(df, p, partition_by, mode=mode)
        else:
            df.write.mode(mode).parquet(p)
    return paths


def time_split(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Split dated per-dish rows at the cutoff; write both parts and report their sizes.

    The cutoff day is the first evaluation day. Both parts are written to the
    shared work folder and the report is read back from the written tables.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    train, evaluation = split_by_day(rows, cutoff)
    train_path, eval_path = write_split(train, evaluation, fresh_dir(spark, "time-split"))
    return split_summary(spark.read.parquet(train_path), spark.read.parquet(eval_path))


def train_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` pooled training rows in a repeatable total order."""
    train = pooled_training_set(spark, folder).where(F.col("split") == "train").drop("split")
    top = top_rows(train, ["day", "store_id", "item", "amount"], n)
    return top.select(F.col("rank").cast("int"), "day", "store_id", "item", "amount", "sum_3d", "mean_3d")


def packed_features(rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Add ``features``: the model inputs as one DOUBLE array; rows with a null input are left out."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok).withColumn("features", F.array(*[F.col(c).cast("double") for c in features]))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled rows with workday and holiday indexes and six lagged stats packed into one vector."""
    rows = packed_features(pooled_training_set(spark, folder))
    return rows.select("store_id", "item", "day", "split", "features", "amount")


# Command-line entry points -------------------------------------------------


def run_pooled_job(spark: SparkSession, input_root: str, output: str, cutoff: dt.date = CUTOFF,
                   header: bool = True, on_error: str = "null") -> dict[str, str]:
    """Read wide store files below ``input_root``; write train, eval and vocabulary tables.

    Fails before any work if an output table already exists. The store id comes from the
    ``store_id=<id>`` folder of each file.
    """
    refuse_existing(spark, *(os.path.join(output, name) for name in OUTPUTS))
    wide = scan_wide_files(spark, input_root, header=header)
    wide = wide.withColumn("store_id", store_id_from_path("file_name"))
    rows, vocab = pooled_features(wide, cutoff, on_error=on_error)
    train, evaluation = split_by_day(rows.drop("split"), cutoff)
    paths = write_split(train, evaluation, output)
    vocab_path = os.path.join(output, "vocabulary")
    vocab.write.mode("errorifexists").parquet(vocab_path)
    return {"train": paths[0], "eval": paths[1], "vocabulary": vocab_path}


def run_per_dish_job(spark: SparkSession, input_root: str, output: str,
                     cutoff: dt.date = CUTOFF, on_error: str = "null") -> dict[str, str]:
    """Read all per-dish files below ``input_root`` in one scan; write per-series tables.

    Train and eval rows are written partitioned by ``store_id`` and
    ``dish_id``, so each series can be read alone by partition pruning.
    """
    refuse_existing(spark, *(os.path.join(output, name) for name in OUTPUTS))
    scanned = scan_dish_files(spark, input_root)
    rows = scanned.withColumn("store_id", store_id_from_path("file_name"))
    feats, vocab = per_dish_features(rows, cutoff, on_error=on_error)
    train, evaluation = split_by_day(feats.drop("split"), cutoff)
    paths = write_split(train, evaluation, output, partition_by=SERIES)
    vocab_path = os.path.join(output, "vocabulary")
    vocab.write.mode("errorifexists").parquet(vocab_path)
    return {"train": paths[0], "eval": paths[1], "vocabulary": vocab_path}


def read_series(spark: SparkSession, output: str, store_id: int, dish_id: int, split: str = "train") -> DataFrame:
    """One series' rows of one split from a per-dish job's output.

    The output is partitioned by store and dish, so the filter prunes the
    scan to that series' folder.
    """
    rows = spark.read.parquet(os.path.join(output, split))
    return rows.where((F.col("store_id") == store_id) & (F.col("dish_id") == dish_id))


def main(argv: list[str] | None = None) -> None:
    """``python -m dishcast.plans.training {pooled|per-dish} INPUT OUTPUT [--cutoff DAY]``."""
    import argparse

    p = argparse.ArgumentParser(description="Build demand-forecasting training tables.")
    p.add_argument("job", choices=["pooled", "per-dish"])
    p.add_argument("input", help="folder holding the delimited export files")
    p.add_argument("output", help="folder to create for the output tables")
    p.add_argument("--cutoff", default=str(CUTOFF), help="first evaluation day, YYYY-MM-DD")
    p.add_argument("--no-header", action="store_true", help="wide files have no header line")
    p.add_argument("--strict", action="store_true", help="fail on malformed dates, temperatures and amounts")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"dishcast-{a.job}").getOrCreate()
    cutoff = dt.date.fromisoformat(a.cutoff)
    on_error = "raise" if a.strict else "null"
    if a.job == "pooled":
        out = run_pooled_job(spark, a.input, a.output, cutoff, header=not a.no_header, on_error=on_error)
    else:
        out = run_per_dish_job(spark, a.input, a.output, cutoff, on_error=on_error)
    for name, path in out.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()


# Plain-SQL statements of the same tables -----------------------------------

_WIDE_PAIRS = f"""w AS (SELECT * FROM wide_days WHERE date_text IS DISTINCT FROM 'date'),
pairs AS (
  SELECT store_id, date_text, day_temp, night_temp, day_weather, night_weather, wind, is_workday, is_holiday,
         dish1 AS dish, {grouped_bigint('amount1')} AS amount FROM w
  UNION ALL SELECT store_id, date_text, day_temp, night_temp, day_weather, night_weather, wind, is_workday,
         is_holiday, dish2, amount2 FROM w
  UNION ALL SELECT store_id, date_text, day_temp, night_temp, day_weather, night_weather, wind, is_workday,
         is_holiday, dish3, amount3 FROM w),
base AS (
  SELECT store_id, {trimmed('dish')} AS item, {cn_day('date_text')} AS day,
         {celsius_int('day_temp')} AS day_temp, {celsius_int('night_temp')} AS night_temp,
         day_weather, night_weather, wind, is_workday, is_holiday, amount
  FROM pairs WHERE {trimmed('dish')} IS NOT NULL AND {cn_day('date_text')} IS NOT NULL)"""


def _lagged_sql(source: str, keys: str) -> str:
    """Rows of ``source`` with lagged stats over series ``keys``; empty 3-day frames dropped."""
    windows = ",\n       ".join(
        f"w{n} AS (PARTITION BY {keys} ORDER BY day RANGE BETWEEN INTERVAL {n + 1} DAYS PRECEDING "
        f"AND INTERVAL 2 DAYS PRECEDING)" for n in (3, 7, 15))
    stats = ", ".join(f"SUM(s) OVER w{n} AS sum_{n}d, SUM(s) OVER w{n} / NULLIF(SUM(c) OVER w{n}, 0) AS mean_{n}d"
                      for n in (3, 7, 15))
    return f"""daily AS (SELECT {keys}, day, SUM(amount) AS s, COUNT(amount) AS c, COUNT(*) AS r
           FROM {source} GROUP BY ALL),
feats AS (SELECT {keys}, day, {stats}, SUM(r) OVER w3 AS r3 FROM daily
  WINDOW {windows}),
kept AS (SELECT b.*, f.* EXCLUDE ({keys}, day, r3) FROM {source} b JOIN feats f USING ({keys}, day)
         WHERE f.r3 > 0)"""


_IDX_COLS, _IDX_JOINS = index_joins("vocab")
POOLED_TRAINING_SET_SQL = f"""WITH {_WIDE_PAIRS}, {_lagged_sql('base', 'store_id, item')},
vocab AS {vocab_sql('kept', '')}
SELECT r.store_id, r.item, r.day, r.day_temp, r.night_temp, CAST(month(r.day) - 1 AS INTEGER) AS month0,
  CAST(dayofweek(r.day) AS INTEGER) AS weekday0,
  CAST(r.sum_3d AS BIGINT) AS sum_3d, r.mean_3d, CAST(r.sum_7d AS BIGINT) AS sum_7d, r.mean_7d,
  CAST(r.sum_15d AS BIGINT) AS sum_15d, r.mean_15d, {_IDX_COLS}, r.amount,
  CASE WHEN r.day < DATE '{CUTOFF}' THEN 'train' ELSE 'eval' END AS split
FROM kept r {_IDX_JOINS}"""

_SERIES_IDX_COLS, _SERIES_IDX_JOINS = index_joins("vocab", ("store_id", "dish_id"))
PER_DISH_ROWS_SQL = f"""WITH {VALID_DISH_ROWS},
base AS (SELECT store_id, dish_id, day, {celsius_int('day_temp')} AS day_temp,
                {celsius_int('night_temp')} AS night_temp, day_weather, night_weather, wind,
                is_workday, is_holiday, amount FROM valid),
{_lagged_sql('base', 'store_id, dish_id')},
vocab AS {vocab_sql('kept', 'store_id, dish_id, ')},
per_dish AS (
SELECT r.store_id, r.dish_id, r.day, CAST(r.day_temp AS DOUBLE) AS day_temp,
  CAST(r.night_temp AS DOUBLE) AS night_temp, CAST(month(r.day) - 1 AS DOUBLE) AS month0,
  CAST(dayofweek(r.day) AS DOUBLE) AS weekday0,
  r.sum_3d, r.mean_3d, r.sum_7d, r.mean_7d, r.sum_15d, r.mean_15d, {_SERIES_IDX_COLS},
  CAST(r.amount AS DOUBLE) AS amount,
  CASE WHEN r.day < DATE '{CUTOFF}' THEN 'train' ELSE 'eval' END AS split
FROM kept r {_SERIES_IDX_JOINS})"""

PER_DISH_TRAINING_SETS_SQL = f"{PER_DISH_ROWS_SQL}\nSELECT * FROM per_dish"

FEATURE_PROJECTION_SQL = f"""{PER_DISH_ROWS_SQL}
SELECT {', '.join(PER_DISH_LAYOUT)} FROM per_dish WHERE split = 'train'"""

POOLED_FEATURE_PROJECTION_SQL = f"SELECT {', '.join(POOLED_LAYOUT)} FROM ({POOLED_TRAINING_SET_SQL})"

TIME_SPLIT_SQL = f"""WITH {VALID_DISH_ROWS}
SELECT 'train' AS split, COUNT(*) AS rows, MIN(day) AS first_day, MAX(day) AS last_day
FROM valid WHERE day < DATE '{CUTOFF}'
UNION ALL
SELECT 'eval', COUNT(*), MIN(day), MAX(day) FROM valid WHERE day >= DATE '{CUTOFF}'"""

_POOLED_ROWS = POOLED_TRAINING_SET_SQL.replace("\nSELECT r.store_id", ",\npooled AS (SELECT r.store_id", 1) + ")"

TRAIN_PREVIEW_SQL = f"""{_POOLED_ROWS}
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in (
      'day', 'store_id', 'item', 'amount',
      *[c for c in POOLED_COLUMNS if c not in ('day', 'store_id', 'item', 'amount', 'split')]))}) AS INTEGER) AS rank,
    day, store_id, item, amount, sum_3d, mean_3d
  FROM pooled WHERE split = 'train') WHERE rank <= 20"""

ASSEMBLE_FEATURES_SQL = f"""{_POOLED_ROWS}
SELECT store_id, item, day, split,
  [{', '.join(f'CAST({c} AS DOUBLE)' for c in MODEL_FEATURES)}] AS features, amount
FROM pooled WHERE {' AND '.join(f'{c} IS NOT NULL' for c in MODEL_FEATURES)}"""
