"""Cleaning raw daily sales tables: typed days, temperatures, amounts and labels.

The raw tables hold the cells exactly as the delimited export files carry them.
These functions replace text with typed values in place (one output row per
input row) or derive the series key from the file path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishcast.functions.parsing import (
    dish_id_from_path,
    is_header_row,
    parse_cn_date,
    parse_grouped_long,
    parse_signed_int,
    trim_label,
)

LABEL_COLUMNS = ("day_weather", "night_weather", "wind", "is_workday", "is_holiday")
TEMP_COLUMNS = ("day_temp", "night_temp")


def with_series_key(dish_days: DataFrame) -> DataFrame:
    """Add ``dish_id`` (from the file path) and ``day`` (parsed date text).

    Header lines and malformed dates get a null ``day``; nothing is dropped.
    """
    return dish_days.withColumns({
        "dish_id": dish_id_from_path("file_name"),
        "day": parse_cn_date("date_text"),
    })


def valid_dish_rows(dish_days: DataFrame, on_error: str = "null") -> DataFrame:
    """Per-dish rows with a real calendar day and a series key (store_id, dish_id).

    Header lines read as data carry ``date`` as their date text and so never
    have a day; they drop out here together with null and malformed dates.

    The key and the day are produced by a one-row generator: a filter on a
    plain projection would be pushed below it with the parsing inlined, and
    every row would be parsed twice (once to filter, once to project).
    With ``on_error='raise'`` a malformed, non-null date fails the job instead
    (drop header lines first).
    """
    parsed = F.struct(dish_id_from_path("file_name").alias("dish_id"),
                      parse_cn_date("date_text", on_error=on_error).alias("day"))
    keyed = dish_days.drop(*[c for c in ("dish_id", "day") if c in dish_days.columns]).select(
        "*", F.inline(F.array(parsed)))
    return keyed.where(F.col("day").isNotNull() & F.col("dish_id").isNotNull() & F.col("store_id").isNotNull())


def trimmed_labels(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Strip outer white space (ASCII and U+3000) from label columns, in place."""
    return df.withColumns({c: trim_label(c) for c in columns})


def typed_temperatures(df: DataFrame, columns: Sequence[str] = TEMP_COLUMNS,
                       on_error: str = "null") -> DataFrame:
    """``-4℃`` → -4 in place; other text becomes null (or fails when strict)."""
    return df.withColumns({c: parse_signed_int(c, on_error=on_error) for c in columns})


def clean_wide_sales(wide: DataFrame, on_error: str = "null") -> DataFrame:
    """Type a raw wide sales table in place, one output row per input row.

    ``date_text`` becomes the DATE column ``day``; temperatures become INT;
    ``amount1`` (text with thousands commas) becomes BIGINT. Every other column,
    header lines and repeated rows included, is copied unchanged.
    """
    cols = []
    for name in wide.columns:
        if name == "date_text":
            cols.append(parse_cn_date("date_text", on_error=on_error).alias("day"))
        elif name in TEMP_COLUMNS:
            cols.append(parse_signed_int(name, on_error=on_error).alias(name))
        elif name == "amount1":
            cols.append(parse_grouped_long("amount1", on_error=on_error).alias("amount1"))
        else:
            cols.append(F.col(name))
    return wide.select(*cols)


def drop_header_rows(df: DataFrame, date_col: str = "date_text") -> DataFrame:
    """Remove header lines that a scan without the header flag read as data."""
    return df.where(~is_header_row(date_col))
