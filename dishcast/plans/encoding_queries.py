"""Label vocabularies and indexes of the weather and calendar columns.

Query functions take ``(spark, folder)``; ``*_SQL`` constants restate each
result in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dishcast.operators.cleaning import LABEL_COLUMNS, valid_dish_rows
from dishcast.operators.encoding import (
    apply_series_vocabulary,
    apply_vocabulary,
    fit_vocabulary,
)
from dishcast.operators.shaping import split_by_day
from dishcast.operators.sizing import materialize
from dishcast.plans.history_queries import SERIES
from dishcast.plans.sql_parts import VALID_DISH_ROWS, index_joins, vocab_sql as _vocab_sql
from dishcast.tables import fresh_dir, read_table

CUTOFF = dt.date(2019, 8, 1)
INDEX_COLUMNS = [f"{c}_idx" for c in LABEL_COLUMNS]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", *LABEL_COLUMNS)


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled label vocabularies of the five label columns as one table."""
    return fit_vocabulary(_rows(spark, folder), LABEL_COLUMNS).select(
        "column_name", "label", "label_count", "label_index")


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid dish-day row with its five pooled label indexes."""
    rows = _rows(spark, folder)
    vocab = materialize(fit_vocabulary(rows, LABEL_COLUMNS))
    return apply_vocabulary(rows, vocab, LABEL_COLUMNS).select(*SERIES, "day", *INDEX_COLUMNS)


def category_vocabulary_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each dish series' own label vocabularies for the five label columns."""
    return fit_vocabulary(_rows(spark, folder), LABEL_COLUMNS, keys=SERIES).select(
        *SERIES, "column_name", "label", "label_count", "label_index")


def category_index_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid dish-day row indexed with its own series' vocabularies."""
    rows = _rows(spark, folder)
    vocab = materialize(fit_vocabulary(rows, LABEL_COLUMNS, keys=SERIES))
    return apply_series_vocabulary(rows, vocab, SERIES, LABEL_COLUMNS).select(*SERIES, "day", *INDEX_COLUMNS)


def category_fit_apply(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF,
                       on_unseen: str = "null") -> DataFrame:
    """Vocabularies fitted on training days only, applied to evaluation rows.

    The fitted vocabulary is saved as a table in the shared work folder, so
    later batches are indexed with the same labels; evaluation rows never
    change it.
    """
    train, evaluation = split_by_day(_rows(spark, folder), cutoff)
    path = fresh_dir(spark, "label-vocabulary")
    fit_vocabulary(train, LABEL_COLUMNS).write.mode("errorifexists").parquet(path)
    vocab = spark.read.parquet(path)
    return apply_vocabulary(evaluation, vocab, LABEL_COLUMNS, on_unseen=on_unseen).select(
        *SERIES, "day", *INDEX_COLUMNS)


CATEGORY_VOCABULARY_SQL = f"""WITH {VALID_DISH_ROWS}
SELECT column_name, label, label_count, label_index FROM {_vocab_sql('valid', '')}"""

CATEGORY_VOCABULARY_PER_SERIES_SQL = f"""WITH {VALID_DISH_ROWS}
SELECT store_id, dish_id, column_name, label, label_count, label_index
FROM {_vocab_sql('valid', 'store_id, dish_id, ')}"""


def _index_sql(vocab: str, rows: str, keyed: bool) -> str:
    cols, joins = index_joins(vocab, ("store_id", "dish_id") if keyed else ())
    return f"SELECT r.store_id, r.dish_id, r.day, {cols} FROM {rows} r {joins}"


CATEGORY_INDEX_SQL = f"""WITH {VALID_DISH_ROWS}, vocab AS {_vocab_sql('valid', '')}
{_index_sql('vocab', 'valid', keyed=False)}"""

CATEGORY_INDEX_PER_SERIES_SQL = f"""WITH {VALID_DISH_ROWS}, vocab AS {_vocab_sql('valid', 'store_id, dish_id, ')}
{_index_sql('vocab', 'valid', keyed=True)}"""

CATEGORY_FIT_APPLY_SQL = f"""WITH {VALID_DISH_ROWS},
train AS (SELECT * FROM valid WHERE day < DATE '{CUTOFF}'),
eval AS (SELECT * FROM valid WHERE day >= DATE '{CUTOFF}'),
vocab AS {_vocab_sql('train', '')}
{_index_sql('vocab', 'eval', keyed=False)}"""
