"""Reports and demand series derived from point-of-sale receipts.

Query functions take ``(spark, folder)``; ``*_SQL`` constants restate each
exact result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.functions.parsing import day_list, parse_decimal
from dishcast.operators.history import lagged_unique_days
from dishcast.operators.sizing import broadcast_if_small
from dishcast.operators.tickets import (
    daily_units,
    item_ids_lenient,
    item_ids_strict,
    item_pieces,
    normalized_channel,
    one_per_ticket,
    opened_at,
    price_values,
    tag_set,
)
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.upsert import latest_daily_rows
from dishcast.plans.history_queries import DIMENSION_BROADCAST_ROWS, STATS
from dishcast.plans.sql_parts import VALID_DISH_ROWS, ticket_time, trimmed
from dishcast.tables import fresh_dir, read_table

# Largest allowed gap between a receipt total and its prices less discount.
TOTAL_TOLERANCE = 0.01


def _tickets(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each receipt once, with its id, export time and the columns asked for; others are not read."""
    return one_per_ticket(read_table(spark, folder, "tickets").select("ticket_id", "exported_at", *columns))


def _pieces_sql(c: str, sep: str = ";") -> str:
    stripped = f"regexp_replace({c}, '{sep}+$', '')"
    return f"(CASE WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, '{sep}') END)"


# One row per ticket id (copies are equal).
DEDUPED_TICKETS = """t AS (SELECT * FROM tickets QUALIFY ROW_NUMBER() OVER (
  PARTITION BY ticket_id ORDER BY exported_at DESC, store_id DESC, opened DESC NULLS LAST) = 1)"""


def ticket_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sold unit of each receipt: line number, dish id and unit price."""
    t = _tickets(spark, folder, "store_id", "items", "prices").select(
        "ticket_id", "store_id", item_ids_strict("items").alias("_ids"),
        item_pieces("prices").alias("_prices"),
    ).where(F.col("_ids").isNotNull())
    lines = t.select("ticket_id", "store_id", "_prices", F.posexplode("_ids").alias("_pos", "dish_id"))
    price = F.try_element_at("_prices", F.col("_pos") + 1)
    return lines.select(
        "ticket_id", "store_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "dish_id",
        parse_decimal(price).alias("unit_price"),
    )


TICKET_ITEM_LINES_SQL = f"""WITH {DEDUPED_TICKETS},
p AS (SELECT ticket_id, store_id, {_pieces_sql('items')} AS ids, {_pieces_sql('prices')} AS prices FROM t
      WHERE items IS NOT NULL),
ok AS (SELECT * FROM p WHERE len(list_filter(ids, lambda x: NOT regexp_full_match(x, '[0-9]+')
                                                   OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
l AS (SELECT ticket_id, store_id, prices, UNNEST(ids) AS piece,
             generate_subscripts(ids, 1) AS pos FROM ok)
SELECT ticket_id, store_id, CAST(pos AS INTEGER) AS line_no, CAST(piece AS BIGINT) AS dish_id,
       CASE WHEN regexp_full_match(prices[pos], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(prices[pos] AS DOUBLE) END AS unit_price
FROM l"""


def ticket_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per store and tag; a tag repeated within a receipt counts once."""
    t = _tickets(spark, folder, "store_id", "tags").select("store_id", "ticket_id", F.explode(tag_set("tags")).alias("tag"))
    return t.groupBy("store_id", "tag").agg(F.count(F.lit(1)).alias("tickets"))


TICKET_TAG_COUNTS_SQL = f"""WITH {DEDUPED_TICKETS},
x AS (SELECT DISTINCT store_id, ticket_id, UNNEST(string_split(tags, '|')) AS tag FROM t WHERE tags IS NOT NULL)
SELECT store_id, tag, COUNT(*) AS tickets FROM x WHERE tag <> '' GROUP BY ALL"""


def member_visit_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Member receipts: number of earlier visits and days since the latest one."""
    t = _tickets(spark, folder, "store_id", "opened", "visits").where(F.col("visits").isNotNull()).select(
        "ticket_id", "store_id", F.to_date(opened_at("opened")).alias("_day"),
        day_list("visits", ";").alias("_visits"),
    )
    ok = t.where(F.col("_day").isNotNull() & (F.size("_visits") > 0))
    return ok.select(
        "ticket_id", "store_id", F.size("_visits").cast("int").alias("visit_count"),
        F.array_max("_visits").alias("last_visit"),
        F.datediff("_day", F.array_max("_visits")).cast("int").alias("days_since_last"),
    )


MEMBER_VISIT_RECENCY_SQL = f"""WITH {DEDUPED_TICKETS},
v AS (SELECT ticket_id, store_id, CAST({ticket_time('opened')} AS DATE) AS d,
             list_transform({_pieces_sql('visits')},
               lambda x: CASE WHEN regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(x AS DATE) END) AS days
      FROM t WHERE visits IS NOT NULL)
SELECT ticket_id, store_id, CAST(len(days) AS INTEGER) AS visit_count, list_max(days) AS last_visit,
       CAST(d - list_max(days) AS INTEGER) AS days_since_last
FROM v WHERE d IS NOT NULL AND len(days) > 0 AND len(list_filter(days, lambda x: x IS NULL)) = 0"""


def hourly_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, guests and revenue per store, day and hour of opening."""
    t = _tickets(spark, folder, "store_id", "opened", "covers", "total").withColumn("_ts", opened_at("opened")).where(F.col("_ts").isNotNull())
    out = t.groupBy("store_id", F.to_date("_ts").alias("day"), F.hour("_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("covers"), F.lit(0)).cast("bigint").alias("covers"),
        F.sum("total").alias("revenue"),
    )
    return out


HOURLY_TICKET_COUNTS_SQL = f"""WITH {DEDUPED_TICKETS},
o AS (SELECT *, {ticket_time('opened')} AS ts FROM t)
SELECT store_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS tickets,
       CAST(COALESCE(SUM(covers), 0) AS BIGINT) AS covers, SUM(total) AS revenue
FROM o WHERE ts IS NOT NULL GROUP BY ALL"""


def dedupe_report(tickets: DataFrame) -> DataFrame:
    """One row per ticket id: its latest copy, the number of copies and whether copies differ.

    Copies differ when the smallest and greatest whole rows are not equal
    (nulls compare equal), an exact test computed with partial aggregation.
    """
    others = [c for c in tickets.columns if c != "ticket_id"]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col("exported_at"), *[F.col(c) for c in others if c != "exported_at"])
    agg = tickets.groupBy("ticket_id").agg(
        F.max_by(row, order).alias("_t"),
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return agg.select("ticket_id", "_t.*", "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))


def ticket_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts collapsed to one row per ticket id, with copy count and conflict flag.

    The deduplicated receipts table is written to the shared work folder and
    the report is read back from it.
    """
    report = dedupe_report(read_table(spark, folder, "tickets"))
    path = fresh_dir(spark, "tickets-deduplicated")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("ticket_id", "store_id", "exported_at", "copies", "conflicting")


TICKET_DEDUPE_SQL = """SELECT ticket_id, arg_max(store_id, exported_at) AS store_id, MAX(exported_at) AS exported_at,
  COUNT(*) AS copies,
  COUNT(DISTINCT (store_id, covers, discount, total, channel, opened, items, prices, tags, visits, exported_at)) > 1
    AS conflicting
FROM tickets GROUP BY ticket_id"""


def ticket_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units sold per store and dish from receipts: the demand series to forecast."""
    return daily_units(read_table(spark, folder, "tickets"))


DAILY_UNITS = f"""{DEDUPED_TICKETS},
p AS (SELECT ticket_id, store_id, CAST({ticket_time('opened')} AS DATE) AS day, {_pieces_sql('items')} AS ids
      FROM t WHERE items IS NOT NULL),
ok AS (SELECT * FROM p WHERE day IS NOT NULL AND len(list_filter(ids, lambda x: NOT regexp_full_match(x, '[0-9]+')
                                                   OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
u AS (SELECT store_id, CAST(UNNEST(ids) AS BIGINT) AS dish_id, day, ticket_id FROM ok),
daily AS (SELECT store_id, dish_id, day, COUNT(*) AS units, COUNT(DISTINCT ticket_id) AS tickets
          FROM u GROUP BY ALL)"""

TICKET_DAILY_DEMAND_SQL = f"""WITH {DAILY_UNITS} SELECT * FROM daily"""


def ticket_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged 3-, 7- and 15-day unit sums and means of receipt-derived daily demand."""
    daily = daily_units(read_table(spark, folder, "tickets")).select("store_id", "dish_id", "day", "units")
    out = lagged_unique_days(daily, ("store_id", "dish_id"), "day", "units")
    return out.select("store_id", "dish_id", "day", "units", *STATS)


TICKET_DEMAND_FEATURES_SQL = f"""WITH {DAILY_UNITS},
f AS (SELECT store_id, dish_id, day, units,
    SUM(units) OVER w3 AS sum_3d, AVG(units) OVER w3 AS mean_3d,
    SUM(units) OVER w7 AS sum_7d, AVG(units) OVER w7 AS mean_7d,
    SUM(units) OVER w15 AS sum_15d, AVG(units) OVER w15 AS mean_15d, COUNT(*) OVER w3 AS r3
  FROM daily
  WINDOW w3 AS (PARTITION BY store_id, dish_id ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (PARTITION BY store_id, dish_id ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (PARTITION BY store_id, dish_id ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING))
SELECT store_id, dish_id, day, units, CAST(sum_3d AS BIGINT) AS sum_3d, mean_3d,
       CAST(sum_7d AS BIGINT) AS sum_7d, mean_7d, CAST(sum_15d AS BIGINT) AS sum_15d, mean_15d
FROM f WHERE r3 > 0"""


def channel_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per store, day and normalized sales channel."""
    t = _tickets(spark, folder, "store_id", "opened", "channel").withColumn("_ts", opened_at("opened")).where(F.col("_ts").isNotNull())
    return t.groupBy("store_id", F.to_date("_ts").alias("day"), normalized_channel("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("tickets"))


CHANNEL_MIX_DAILY_SQL = f"""WITH {DEDUPED_TICKETS},
o AS (SELECT store_id, CAST({ticket_time('opened')} AS DATE) AS day,
             COALESCE(NULLIF(lower({trimmed('channel')}), ''), 'unknown') AS channel FROM t)
SELECT store_id, day, channel, COUNT(*) AS tickets FROM o WHERE day IS NOT NULL GROUP BY ALL"""


def ticket_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose total is missing or disagrees with prices less discount."""
    t = _tickets(spark, folder, "store_id", "total", "discount", "prices").withColumn("_prices", price_values("prices"))
    expected = F.aggregate("_prices", F.lit(0.0), lambda a, x: a + x) * (F.lit(1.0) - F.col("discount").cast("double"))
    t = t.withColumn("expected", F.when(F.col("_prices").isNotNull() & F.col("discount").isNotNull(), expected))
    reason = (
        F.when(F.col("total").isNull(), F.lit("total_null"))
        .when(F.col("discount").isNull(), F.lit("discount_null"))
        .when(F.col("_prices").isNull(), F.lit("prices_bad"))
        .when(F.abs(F.col("total") - F.col("expected")) > TOTAL_TOLERANCE, F.lit("mismatch"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "ticket_id", "store_id", "total", "expected", "reason")


TICKET_TOTAL_CHECK_SQL = f"""WITH {DEDUPED_TICKETS},
p AS (SELECT *, list_transform({_pieces_sql('prices')},
        lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(x AS DOUBLE) END) AS pv FROM t),
q AS (SELECT *, CASE WHEN prices IS NOT NULL AND len(pv) > 0 AND len(list_filter(pv, lambda x: x IS NULL)) = 0
                     THEN pv END AS good FROM p),
e AS (SELECT *, CASE WHEN good IS NOT NULL AND discount IS NOT NULL
                     THEN list_reduce(list_prepend(0.0::DOUBLE, good), lambda a, b: a + b) * (1.0 - CAST(discount AS DOUBLE)) END
                AS expected FROM q)
SELECT ticket_id, store_id, total, expected,
  CASE WHEN total IS NULL THEN 'total_null' WHEN discount IS NULL THEN 'discount_null'
       WHEN good IS NULL THEN 'prices_bad' WHEN abs(total - expected) > {TOTAL_TOLERANCE} THEN 'mismatch' END AS reason
FROM e WHERE reason IS NOT NULL"""


def unknown_dish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt dish ids that are not on the receipt store's own menu."""
    t = _tickets(spark, folder, "store_id", "items").select(
        "store_id", "ticket_id", F.explode(F.array_distinct(item_ids_lenient("items"))).alias("dish_id"))
    per_dish = t.groupBy("store_id", "dish_id").agg(F.count(F.lit(1)).alias("tickets"))
    menu = read_table(spark, folder, "menu").select("dish_id", "store_id")
    menu_small = broadcast_if_small(menu, DIMENSION_BROADCAST_ROWS, stored=True)
    unknown = per_dish.join(menu_small, ["store_id", "dish_id"], "left_anti")
    listed = menu_small.select("dish_id").distinct().withColumn("on_other_menu", F.lit(True))
    return unknown.join(listed, "dish_id", "left").select(
        "store_id", "dish_id", F.coalesce("on_other_menu", F.lit(False)).alias("on_other_menu"), "tickets")


UNKNOWN_DISH_REPORT_SQL = f"""WITH {DEDUPED_TICKETS},
u AS (SELECT DISTINCT store_id, ticket_id, TRY_CAST(x AS BIGINT) AS dish_id
      FROM (SELECT store_id, ticket_id, UNNEST({_pieces_sql('items')}) AS x FROM t WHERE items IS NOT NULL)
      WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
c AS (SELECT store_id, dish_id, COUNT(*) AS tickets FROM u GROUP BY ALL)
SELECT c.store_id, c.dish_id, EXISTS (SELECT 1 FROM menu m WHERE m.dish_id = c.dish_id) AS on_other_menu, c.tickets
FROM c WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.dish_id = c.dish_id AND m.store_id = c.store_id)"""


def menu_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every (store, dish) on a menu, in the per-dish exports or on receipts, with where it appears.

    ``on_menu``, ``exported`` and ``sold`` tell whether the store's menu lists
    the dish, whether the store exports a daily series for it (a valid
    per-dish row) and whether its receipts sell it (its id on a receipt row
    of the store). A flag is an existence test, so re-delivered receipt
    copies add nothing and the receipts need no deduplication shuffle. Rows
    with a false flag point at menu items without a demand series or demand
    without a menu entry. The three sources are tagged, stacked and reduced
    to one row per pair with partial aggregation, so no join is needed and a
    hot store is reduced map-side.
    """
    menu = read_table(spark, folder, "menu").select("store_id", "dish_id", F.lit(1).alias("_src"))
    exported = valid_dish_rows(read_table(spark, folder, "dish_days")).select(
        "store_id", "dish_id", F.lit(2).alias("_src"))
    sold = read_table(spark, folder, "tickets").select(
        "store_id", F.explode(item_ids_lenient("items")).alias("dish_id"), F.lit(3).alias("_src"))
    tagged = menu.unionByName(exported).unionByName(sold).where(
        F.col("store_id").isNotNull() & F.col("dish_id").isNotNull())
    return tagged.groupBy("store_id", "dish_id").agg(
        F.bool_or(F.col("_src") == 1).alias("on_menu"),
        F.bool_or(F.col("_src") == 2).alias("exported"),
        F.bool_or(F.col("_src") == 3).alias("sold"),
    )


MENU_COVERAGE_SQL = f"""WITH {VALID_DISH_ROWS},
s AS (SELECT store_id, TRY_CAST(x AS BIGINT) AS dish_id
      FROM (SELECT store_id, UNNEST({_pieces_sql('items')}) AS x FROM tickets WHERE items IS NOT NULL)
      WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
a AS (SELECT store_id, dish_id, 1 AS src FROM menu UNION ALL SELECT store_id, dish_id, 2 FROM valid
      UNION ALL SELECT store_id, dish_id, 3 FROM s)
SELECT store_id, dish_id, BOOL_OR(src = 1) AS on_menu, BOOL_OR(src = 2) AS exported, BOOL_OR(src = 3) AS sold
FROM a WHERE store_id IS NOT NULL AND dish_id IS NOT NULL GROUP BY ALL"""


def approx_distinct_dishes(spark: SparkSession, folder: str, relative_error: float | None = None) -> DataFrame:
    """Distinct dishes sold per store and month from receipts.

    By default the count is exact: (store, month, dish) triples are
    deduplicated map-side and counted, which is cheap because the key space is
    bounded by the menus. A re-delivered receipt adds no new triple, so the
    receipts are read as they are, without a deduplication shuffle. With ``relative_error`` it is a HyperLogLog++
    estimate (``approx_count_distinct``), for dish spaces too large to count.
    """
    t = read_table(spark, folder, "tickets").select(
        "store_id", F.trunc(opened_at("opened"), "month").alias("month"),
        F.explode(item_ids_lenient("items")).alias("dish_id"),
    ).where(F.col("month").isNotNull())
    if relative_error is not None:
        return t.groupBy("store_id", "month").agg(
            F.approx_count_distinct("dish_id", relative_error).alias("dishes"))
    return t.distinct().groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("dishes"))


APPROX_DISTINCT_DISHES_SQL = f"""WITH
u AS (SELECT store_id, CAST(date_trunc('month', {ticket_time('opened')}) AS DATE) AS month,
             UNNEST({_pieces_sql('items')}) AS x FROM tickets WHERE items IS NOT NULL)
SELECT store_id, month, COUNT(DISTINCT TRY_CAST(x AS BIGINT)) AS dishes FROM u
WHERE month IS NOT NULL AND regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL GROUP BY ALL"""


def export_vs_receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, dish and day: the exported daily amount next to the units counted from receipts.

    The export side is the current daily row (latest export wins); the receipt
    side is :func:`dishcast.operators.tickets.daily_units`. A full outer join
    keeps days present on one side only; ``difference`` is export minus
    receipts when both are known.
    """
    exported = latest_daily_rows(valid_dish_rows(read_table(spark, folder, "dish_days")), values=["amount"]).select(
        "store_id", "dish_id", "day", F.col("amount").alias("export_amount"))
    counted = daily_units(read_table(spark, folder, "tickets")).select(
        "store_id", "dish_id", "day", F.col("units").alias("receipt_units"))
    both = exported.join(counted, ["store_id", "dish_id", "day"], "full_outer")
    return both.select("store_id", "dish_id", "day", "export_amount", "receipt_units",
                       (F.col("export_amount") - F.col("receipt_units")).alias("difference"))


EXPORT_VS_RECEIPT_RECONCILIATION_SQL = f"""WITH {VALID_DISH_ROWS},
ex AS (SELECT store_id, dish_id, day, amount AS export_amount FROM valid
       QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, dish_id, day
                                  ORDER BY exported_at DESC, amount DESC NULLS LAST) = 1),
{DAILY_UNITS}
SELECT COALESCE(ex.store_id, daily.store_id) AS store_id, COALESCE(ex.dish_id, daily.dish_id) AS dish_id,
       COALESCE(ex.day, daily.day) AS day, ex.export_amount, daily.units AS receipt_units,
       ex.export_amount - daily.units AS difference
FROM ex FULL OUTER JOIN daily ON ex.store_id = daily.store_id AND ex.dish_id = daily.dish_id AND ex.day = daily.day"""
