"""Decoding point-of-sale receipts: deduplication, item and price lists, open times.

A receipt can be exported more than once; copies share the ``ticket_id``.
Deduplication is an aggregation by ``ticket_id`` with map-side partial
aggregation, so even a ticket delivered millions of times is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishcast.functions.parsing import (
    decimal_list,
    id_list,
    ids_in_list,
    list_pieces,
    parse_ticket_time,
    trim_label,
)

ITEM_SEPARATOR = ";"
TAG_SEPARATOR = r"\|"
UNKNOWN_CHANNEL = "unknown"


def one_per_ticket(tickets: DataFrame) -> DataFrame:
    """Keep one row per ``ticket_id``: the copy exported last (ties: greatest row).

    Deterministic whatever the partitioning, since the choice is an aggregate
    over an ordering of the whole row. Select the needed columns first, as all
    that are there are read and shuffled.
    """
    others = [c for c in tickets.columns if c not in ("ticket_id", "exported_at")]
    agg = tickets.groupBy("ticket_id").agg(F.max(F.struct("exported_at", *others)).alias("_t"))
    return agg.select("ticket_id", "_t.*").select(*tickets.columns)


def item_pieces(items: Column | str = "items") -> Column:
    """Item list pieces, trailing empty pieces dropped."""
    return list_pieces(items, ITEM_SEPARATOR)[1]


def item_ids_strict(items: Column | str = "items") -> Column:
    """Dish ids of a receipt, or null unless every piece is an ASCII-digit 64-bit id."""
    return id_list(items, ITEM_SEPARATOR)


def item_ids_lenient(items: Column | str = "items") -> Column:
    """Dish ids of a receipt, ignoring pieces that are not ASCII-digit 64-bit ids."""
    return ids_in_list(items, ITEM_SEPARATOR)


def price_values(prices: Column | str = "prices") -> Column:
    """Unit prices as DOUBLE; null when the list is null, empty or has a bad piece."""
    return decimal_list(prices, ITEM_SEPARATOR)


def opened_at(opened: Column | str = "opened") -> Column:
    """Open time as TIMESTAMP_NTZ wall clock; null unless ``yyyy/MM/dd HH:mm``."""
    return parse_ticket_time(opened)


def normalized_channel(channel: Column | str = "channel") -> Column:
    """Lower-cased channel without outer white space; null or empty → 'unknown'."""
    c = F.lower(trim_label(channel))
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN_CHANNEL)).otherwise(c)


def tag_set(tags: Column | str = "tags") -> Column:
    """Distinct non-empty tags of a receipt, compared exactly."""
    pieces = F.split(tags if isinstance(tags, Column) else F.col(tags), TAG_SEPARATOR, -1)
    return F.array_distinct(F.array_remove(pieces, F.lit("")))


def daily_units(tickets: DataFrame) -> DataFrame:
    """Units sold per (store, dish, day) from valid receipts, each ticket once.

    A receipt counts when its open time parses and every item piece is an id.
    ``units`` counts item occurrences; ``tickets`` counts distinct receipts: of
    a receipt's sorted ids, each dish's first one stands for the receipt.
    """
    t = one_per_ticket(tickets.select("ticket_id", "store_id", "opened", "items", "exported_at")).select(
        "store_id", F.to_date(opened_at("opened")).alias("day"),
        F.sort_array(item_ids_strict("items")).alias("_ids"),
    ).where(F.col("day").isNotNull() & F.col("_ids").isNotNull())
    lines = t.select("store_id", "day", "_ids", F.posexplode("_ids").alias("_at", "dish_id"))
    first = (F.col("_at") == 0) | (F.get("_ids", F.col("_at") - 1) != F.col("dish_id"))
    return lines.select("store_id", "dish_id", "day", first.cast("bigint").alias("_first")).groupBy(
        "store_id", "dish_id", "day").agg(F.count(F.lit(1)).alias("units"), F.sum("_first").alias("tickets"))
