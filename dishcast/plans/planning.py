"""Demand planning: catering spikes, new dishes, dishes that rarely sell, set meals,
and forecasts that add up over dishes, stores and cities.

Query functions take ``(spark, folder)``; ``*_SQL`` constants restate each exact
result in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishcast.model.demand import fit_demand_model, non_null_rows, predict
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.history import daily_totals, lagged_from_daily, lagged_unique_days
from dishcast.operators.reconcile import reconcile
from dishcast.operators.shaping import with_calendar
from dishcast.operators.sizing import materialize
from dishcast.operators.tickets import daily_units, item_ids_strict, one_per_ticket, opened_at
from dishcast.plans.exports import create_namespace
from dishcast.plans.forecasts import at_once
from dishcast.plans.history_queries import SERIES, STATS, dish_feature_rows
from dishcast.plans.scoring import DISH_MODEL_FEATURES
from dishcast.plans.sql_parts import TRAILING_STATS_BODY, VALID_DISH_ROWS
from dishcast.plans.ticket_queries import DAILY_UNITS, TICKET_DAILY_DEMAND_SQL
from dishcast.plans.training import CUTOFF
from dishcast.sinks.tables import write_bucketed
from dishcast.tables import fresh_dir, read_table


def current_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """(store_id, dish_id, day, amount): the latest exported amount of every series and day."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount", "exported_at")
    newest = F.max(F.struct("exported_at", F.col("amount").isNotNull(), "amount")).alias("_newest")
    return rows.groupBy(*SERIES, "day").agg(newest).select(*SERIES, "day", "_newest.amount")


CURRENT_AMOUNTS = f"""{VALID_DISH_ROWS},
current_days AS (SELECT store_id, dish_id, day, amount FROM valid
  QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, dish_id, day ORDER BY exported_at DESC, amount DESC NULLS LAST) = 1)"""


# Catering spikes -----------------------------------------------------------------

#: A day is a spike when it sells more than this many times the usual amount.
SPIKE_FACTOR = 5.0


def with_spikes(daily: DataFrame, keys: Sequence[str], factor: float = SPIKE_FACTOR) -> DataFrame:
    """Add ``usual``, the median of the 15 days that end two days before, and ``is_spike``.

    ``daily`` has one row per (keys, day). The median needs at most 15 values
    of a series at a time.
    """
    past = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-16, -2)
    known = F.array_sort(F.collect_list("amount").over(past))
    n = F.size("_past")
    middle = (F.get("_past", F.floor((n - 1) / 2).cast("int")) + F.get("_past", F.floor(n / 2).cast("int"))) / 2
    out = daily.withColumn("_past", known).withColumn("usual", middle).drop("_past")
    spike = (F.col("usual") > 0) & (F.col("amount") > factor * F.col("usual"))
    return out.withColumn("is_spike", F.coalesce(spike, F.lit(False)))


def spike_free_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged statistics in which a rare catering spike counts as a usual day."""
    days = with_spikes(current_amounts(spark, folder), SERIES)
    cleaned = days.withColumn("_cleaned", F.when(F.col("is_spike"), F.col("usual")).otherwise(F.col("amount")))
    return lagged_unique_days(cleaned, SERIES, value="_cleaned").select(
        *SERIES, "day", "amount", "usual", "is_spike", *STATS)


def _frame(first: int, last: int) -> str:
    return f"(PARTITION BY store_id, dish_id ORDER BY day RANGE BETWEEN INTERVAL {first} DAYS PRECEDING AND INTERVAL {last} DAYS PRECEDING)"


SPIKE_FREE_FEATURES_SQL = f"""WITH {CURRENT_AMOUNTS},
u AS (SELECT *, MEDIAN(amount) OVER {_frame(16, 2)} AS usual FROM current_days),
s AS (SELECT *, COALESCE(usual > 0 AND amount > 5 * usual, FALSE) AS is_spike FROM u),
c AS (SELECT *, CASE WHEN is_spike THEN usual ELSE amount END AS cleaned FROM s)
SELECT store_id, dish_id, day, amount, usual, is_spike,
  {', '.join(f'SUM(cleaned) OVER {_frame(n + 1, 2)} AS sum_{n}d, AVG(cleaned) OVER {_frame(n + 1, 2)} AS mean_{n}d' for n in (3, 7, 15))}
FROM c QUALIFY COUNT(*) OVER {_frame(4, 2)} > 0"""


# New dishes ----------------------------------------------------------------------

LAUNCH_DAYS = 14


def launch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The first two weeks of every dish that a store took up later than its first day.

    A forecast is the mean sale of the store's other dishes in the week that
    ends two days before the launch, times how earlier launches compared with
    that level on the same day after theirs. Launches of the last two weeks
    are not over yet, so only those 15 or more days older are compared.
    """
    daily = materialize(current_amounts(spark, folder))
    first = daily.groupBy(*SERIES).agg(F.min("day").alias("first_day"))
    opened = first.groupBy("store_id").agg(F.min("first_day").alias("_opened"))
    # Before its launch a dish has no rows, so the store's mean is that of its other dishes.
    levels = lagged_from_daily(daily_totals(daily, ["store_id"], "day", "amount"), ["store_id"], "day", [7], keep_empty=True)
    launches = first.join(opened, "store_id").where("first_day > _opened").join(
        levels.select("store_id", F.col("day").alias("first_day"), F.col("mean_7d").alias("level")), ["store_id", "first_day"])
    steps = launches.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(LAUNCH_DAYS - 1))))
    steps = steps.withColumn("day", F.date_add("first_day", F.col("step")))
    steps = materialize(steps.join(daily.withColumnRenamed("amount", "actual"), [*SERIES, "day"], "left"))

    known = F.col("level").isNotNull() & F.col("actual").isNotNull()
    sums = steps.groupBy("step", "first_day").agg(
        F.sum(F.when(known, F.col("actual"))).alias("_actuals"), F.sum(F.when(known, F.col("level"))).alias("_levels"))
    earlier = Window.partitionBy("step").orderBy(F.unix_date("first_day")).rangeBetween(
        Window.unboundedPreceding, -(LAUNCH_DAYS + 1))
    ratios = sums.select("step", "first_day", F.try_divide(F.sum("_actuals").over(earlier), F.sum("_levels").over(earlier)).alias("ratio"))
    return steps.join(ratios, ["step", "first_day"]).select(
        *SERIES, "step", "day", "level", "ratio", (F.col("level") * F.col("ratio")).alias("forecast"), "actual")


LAUNCH_FORECAST_SQL = f"""WITH {CURRENT_AMOUNTS},
f AS (SELECT store_id, dish_id, MIN(day) AS f FROM current_days GROUP BY ALL),
l AS (SELECT *, (SELECT AVG(amount) FROM current_days d WHERE d.store_id = f.store_id AND d.dish_id <> f.dish_id
                 AND d.day BETWEEN f.f - 8 AND f.f - 2) AS level
      FROM f WHERE f.f > (SELECT MIN(day) FROM current_days d WHERE d.store_id = f.store_id)),
s AS (SELECT l.*, CAST(step AS INTEGER) AS step, CAST(l.f + CAST(step AS INTEGER) AS DATE) AS day FROM l, range(14) r(step)),
a AS (SELECT s.*, d.amount AS actual FROM s LEFT JOIN current_days d USING (store_id, dish_id, day)),
r AS (SELECT a.*, (SELECT SUM(b.actual) / NULLIF(SUM(b.level), 0) FROM a b WHERE b.step = a.step AND b.f <= a.f - 15
                   AND b.level IS NOT NULL AND b.actual IS NOT NULL) AS ratio FROM a)
SELECT store_id, dish_id, step, day, level, ratio, level * ratio AS forecast, actual FROM r"""


# Dishes that rarely sell ---------------------------------------------------------

SMOOTHING = 0.1


def smoothed(value: Column, position: Column, n: Column, rate: float = SMOOTHING) -> Column:
    """Aggregate: exponential smoothing of ``value`` over positions 1 … n, starting from the first value.

    Unrolled, every value has a fixed weight, so this is a plain sum.
    """
    weight = F.pow(F.lit(1 - rate), n - position) * F.when(position > 1, F.lit(rate)).otherwise(F.lit(1.0))
    return F.sum(F.when(position >= 1, weight * value))


def intermittent_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units a day to expect of every dish, from the smoothed size of its sales and the gaps between them."""
    sales = daily_units(read_table(spark, folder, "tickets"))
    series = Window.partitionBy(*SERIES)
    placed = sales.select(
        *SERIES, "day", "units", F.row_number().over(series.orderBy("day")).alias("_k"),
        F.count(F.lit(1)).over(series).alias("sale_days"), F.datediff("day", F.lag("day").over(series.orderBy("day"))).alias("_gap"))
    k, n = F.col("_k"), F.col("sale_days")
    out = placed.groupBy(*SERIES, "sale_days").agg(
        F.max("day").alias("last_day"), smoothed(F.col("units"), k, n).alias("size"), smoothed(F.col("_gap"), k - 1, n - 1).alias("gap"))
    return out.select(*SERIES, "last_day", "sale_days", "size", "gap", (F.col("size") / F.col("gap")).alias("forecast"))


INTERMITTENT_DEMAND_FORECAST_SQL = f"""WITH RECURSIVE sales AS ({TICKET_DAILY_DEMAND_SQL}),
k AS (SELECT store_id, dish_id, day, units, ROW_NUMBER() OVER w AS k, day - LAG(day) OVER w AS gap
      FROM sales WINDOW w AS (PARTITION BY store_id, dish_id ORDER BY day)),
walk AS (
  SELECT store_id, dish_id, day, k, CAST(units AS DOUBLE) AS size, CAST(NULL AS DOUBLE) AS gap FROM k WHERE k = 1
  UNION ALL
  SELECT k.store_id, k.dish_id, k.day, k.k, w.size + 0.1 * (k.units - w.size), COALESCE(w.gap + 0.1 * (k.gap - w.gap), k.gap)
  FROM walk w JOIN k ON k.store_id = w.store_id AND k.dish_id = w.dish_id AND k.k = w.k + 1)
SELECT store_id, dish_id, day AS last_day, k AS sale_days, size, gap, size / gap AS forecast
FROM walk QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, dish_id ORDER BY k DESC) = 1"""


# Set meals -----------------------------------------------------------------------

def dishes_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of dishes on common receipts of a store, and how much more often than by chance.

    Receipts with the same dishes are counted before their pairs are made, so
    the work grows with the different baskets, not with the receipts.
    """
    tickets = read_table(spark, folder, "tickets").select("ticket_id", "store_id", "opened", "items", "exported_at")
    dishes = F.array_sort(F.array_distinct(item_ids_strict("items")))
    baskets = one_per_ticket(tickets).where(opened_at("opened").isNotNull()).select("store_id", dishes.alias("_dishes"))
    baskets = materialize(baskets.where(F.size("_dishes") > 0).groupBy("store_id", "_dishes").agg(F.count(F.lit(1)).alias("_n")))

    single = baskets.select("store_id", "_n", F.explode("_dishes").alias("dish_id"))
    single = single.groupBy("store_id", "dish_id").agg(F.sum("_n").alias("receipts"))
    whole = baskets.groupBy("store_id").agg(F.sum("_n").alias("_all"))
    firsts = baskets.select("store_id", "_n", "_dishes", F.posexplode("_dishes").alias("_at", "dish_a"))
    later = F.slice("_dishes", F.col("_at") + 2, F.size("_dishes"))
    pairs = firsts.select("store_id", "_n", "dish_a", F.explode(later).alias("dish_b"))
    pairs = pairs.groupBy("store_id", "dish_a", "dish_b").agg(F.sum("_n").alias("together"))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF("store_id", f"dish_{side}", f"receipts_{side}"), ["store_id", f"dish_{side}"])
    lift = F.col("together").cast("double") * F.col("_all") / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.join(whole, "store_id").select(
        "store_id", "dish_a", "dish_b", "together", "receipts_a", "receipts_b", lift.alias("lift"))


DISHES_BOUGHT_TOGETHER_SQL = f"""WITH {DAILY_UNITS},
d AS (SELECT DISTINCT store_id, ticket_id, dish_id FROM u),
n AS (SELECT store_id, COUNT(DISTINCT ticket_id) AS n FROM d GROUP BY ALL),
c AS (SELECT store_id, dish_id, COUNT(*) AS c FROM d GROUP BY ALL),
common AS (SELECT a.store_id, a.dish_id AS dish_a, b.dish_id AS dish_b, COUNT(*) AS together
      FROM d a JOIN d b ON a.store_id = b.store_id AND a.ticket_id = b.ticket_id AND a.dish_id < b.dish_id GROUP BY ALL)
SELECT common.store_id, dish_a, dish_b, together, a.c AS receipts_a, b.c AS receipts_b,
       CAST(together AS DOUBLE) * n / (CAST(a.c AS DOUBLE) * b.c) AS lift
FROM common JOIN n USING (store_id) JOIN c a ON a.store_id = common.store_id AND a.dish_id = dish_a
       JOIN c b ON b.store_id = common.store_id AND b.dish_id = dish_b"""


# Stored features that join without moving ------------------------------------------

FEATURE_KEYS = (*SERIES, "day")
RECEIPT_NAMES = {c: f"ticket_{c}" for c in STATS}


def join_stored_features(spark: SparkSession, exported: str, received: str) -> DataFrame:
    """Features from exports next to those from receipts of the same dish and day.

    Both tables must have been written by :func:`dishcast.sinks.tables.write_bucketed`
    with the same keys and buckets; then neither is shuffled.
    """
    return spark.table(exported).hint("merge").join(spark.table(received), list(FEATURE_KEYS))


def bucketed_feature_join(spark: SparkSession, folder: str) -> DataFrame:
    """Store the features from exports and from receipts in equal buckets, and join the stored tables.

    Buckets are by series and day, so a series that holds much of the data is
    spread over all of them; within a bucket each series lies together.
    """
    exported = dish_feature_rows(read_table(spark, folder, "dish_days")).select(*FEATURE_KEYS, "amount", *STATS)
    received = lagged_unique_days(daily_units(read_table(spark, folder, "tickets")), SERIES, "day", "units")
    received = received.select(*FEATURE_KEYS, "units", *STATS).withColumnsRenamed(RECEIPT_NAMES)
    namespace = create_namespace(spark, fresh_dir(spark, "bucketed-features"))
    tables = {f"{namespace}.exported": exported, f"{namespace}.received": received}
    for name, rows in tables.items():
        write_bucketed(rows, name, FEATURE_KEYS)
    return join_stored_features(spark, *tables)


BUCKETED_FEATURE_JOIN_SQL = f"""WITH {VALID_DISH_ROWS},
{TRAILING_STATS_BODY},
units AS ({TICKET_DAILY_DEMAND_SQL}),
t AS (SELECT store_id, dish_id, day, units,
  {', '.join(f'CAST(SUM(units) OVER {_frame(n + 1, 2)} AS BIGINT) AS ticket_sum_{n}d, AVG(units) OVER {_frame(n + 1, 2)} AS ticket_mean_{n}d' for n in (3, 7, 15))}
  FROM units QUALIFY COUNT(*) OVER {_frame(4, 2)} > 0)
SELECT * FROM stats JOIN t USING (store_id, dish_id, day)"""


# Forecasts that add up -------------------------------------------------------------

def _level_forecasts(daily: DataFrame, keys: Sequence[str], cutoff: dt.date) -> DataFrame:
    """(keys, day, amount, base): forecasts from ``cutoff`` on by a model fitted on this level's earlier days."""
    rows = materialize(non_null_rows(with_calendar(lagged_unique_days(daily, keys)), DISH_MODEL_FEATURES))
    model = fit_demand_model(rows.where(F.col("day") < F.lit(cutoff)), DISH_MODEL_FEATURES)
    scored = predict(model, rows.where(F.col("day") >= F.lit(cutoff)), DISH_MODEL_FEATURES)
    return materialize(scored.select(*keys, "day", "amount", F.col("prediction").alias("base")))


def reconciled_forecasts(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecasts for dishes, stores and cities, changed as little as possible so that they add up.

    Each level has a model of its own. Stores that the ``stores`` table lacks
    are left out.
    """
    cities = read_table(spark, folder, "stores").select("store_id", "city_id")
    dishes = materialize(current_amounts(spark, folder).join(cities, "store_id"))
    keys = {"dish": ("city_id", *SERIES), "store": ("city_id", "store_id"), "city": ("city_id",)}
    daily = {level: dishes.groupBy(*k, "day").agg(F.sum("amount").alias("amount")) for level, k in keys.items()}
    based = at_once(spark, lambda level: _level_forecasts(daily[level], keys[level], cutoff), list(keys))
    levels = reconcile(*based, [*keys["store"], "day"], [*keys["city"], "day"])
    out = None
    for level, rows in zip(keys, levels):
        ids = [F.col(c) if c in keys[level] else F.lit(None).cast("bigint").alias(c) for c in keys["dish"]]
        part = rows.select(F.lit(level).alias("level"), *ids, "day", "amount", "base", "forecast")
        out = part if out is None else out.unionByName(part)
    return out
