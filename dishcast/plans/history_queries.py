"""Lagged demand features of per-dish daily sales.

Each query function takes ``(spark, folder)``, reads the input tables from the
folder and returns a DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over the input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.history import (
    attach_window_totals,
    lagged_unique_days,
    next_day_features,
    recent_history,
    sliding_totals,
    stat_columns,
    trailing_stats_by_day,
    trailing_stats as add_trailing_stats,
)
from dishcast.operators.sizing import broadcast_if_small
from dishcast.plans.sql_parts import TRAILING_STATS_BODY, VALID_DISH_ROWS
from dishcast.tables import read_table

SERIES = ("store_id", "dish_id")
STATS = tuple(stat_columns())
# Dimension tables (menu, stores, cities) are broadcast only up to this many rows.
DIMENSION_BROADCAST_ROWS = 2_000_000


def dish_feature_rows(dish_days: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Valid per-dish rows with lagged 3-, 7- and 15-day sums and means.

    The frame of day D covers D-N-1 … D-2; rows whose 3-day frame is empty are
    dropped. Columns: store_id, dish_id, day, amount and the six statistics.
    With ``first`` or ``last``, rows of other days are left out before the
    frames are computed.
    """
    rows = valid_dish_rows(dish_days).select(*SERIES, "day", "amount")
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("day") <= F.lit(last))
    return add_trailing_stats(rows, SERIES, "day", "amount").select(*SERIES, "day", "amount", *STATS)


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged sales statistics for every valid dish-day row."""
    return dish_feature_rows(read_table(spark, folder, "dish_days"))


TRAILING_STATS_SQL = f"""WITH {VALID_DISH_ROWS}, {TRAILING_STATS_BODY}
SELECT * FROM stats"""


def trailing_stats_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """All dishes of all stores as one series: one row per day with lagged totals."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select("day", "amount")
    return trailing_stats_by_day(rows, (), "day", "amount")


TRAILING_STATS_UNKEYED_SQL = f"""WITH {VALID_DISH_ROWS},
daily AS (SELECT day, SUM(amount) AS s, COUNT(amount) AS c, COUNT(*) AS r FROM valid GROUP BY day)
SELECT * EXCLUDE (r3) FROM (
  SELECT day, r AS rows,
    SUM(s) OVER w3 AS sum_3d, SUM(s) OVER w3 / NULLIF(SUM(c) OVER w3, 0) AS mean_3d,
    SUM(s) OVER w7 AS sum_7d, SUM(s) OVER w7 / NULLIF(SUM(c) OVER w7, 0) AS mean_7d,
    SUM(s) OVER w15 AS sum_15d, SUM(s) OVER w15 / NULLIF(SUM(c) OVER w15, 0) AS mean_15d,
    SUM(r) OVER w3 AS r3
  FROM daily
  WINDOW w3 AS (ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING))
WHERE r3 > 0"""


def _sliding(spark: SparkSession, folder: str, keys: tuple[str, ...]) -> DataFrame:
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*keys, "day", "amount")
    out = sliding_totals(rows, keys, "day", "amount")
    return out.select(*keys, F.col("n_days").cast("int"), "window_start", "window_end",
                      "feature_day", "rows", "total", "mean")


def sliding_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per dish series: sum and mean over every non-empty 3-, 7- and 15-day window."""
    return _sliding(spark, folder, SERIES)


def sliding_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """All dish sales together: sum and mean over every non-empty sliding window."""
    return _sliding(spark, folder, ())


_SLIDING_SQL = """WITH {valid},
daily AS (SELECT {keys}day, SUM(amount) AS s, COUNT(amount) AS c, COUNT(*) AS r FROM valid GROUP BY ALL),
fan AS (SELECT {keys}n AS n_days, CAST(day - CAST(k AS INTEGER) AS DATE) AS window_start, s, c, r
        FROM daily, (SELECT n, k FROM (VALUES (3), (7), (15)) t(n), range(0, 15) g(k) WHERE k < n))
SELECT {keys}CAST(n_days AS INTEGER) AS n_days, window_start,
       CAST(window_start + CAST(n_days AS INTEGER) AS DATE) AS window_end,
       CAST(window_start + CAST(n_days AS INTEGER) + 1 AS DATE) AS feature_day,
       SUM(r) AS rows, SUM(s) AS total, SUM(s) / NULLIF(SUM(c), 0) AS mean
FROM fan GROUP BY ALL"""

SLIDING_KEYED_SQL = _SLIDING_SQL.format(valid=VALID_DISH_ROWS, keys="store_id, dish_id, ")
SLIDING_UNKEYED_SQL = _SLIDING_SQL.format(valid=VALID_DISH_ROWS, keys="")


def attach_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dish lagged statistics in join form: window totals per series joined to each row.

    Same result as :func:`trailing_stats`, computed the way a sliding-window
    aggregation plus equi-joins would; kept to show the two forms agree.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount")
    windows = sliding_totals(rows, SERIES, "day", "amount")
    return attach_window_totals(rows, windows, SERIES).select(*SERIES, "day", "amount", *STATS)


ATTACH_KEYED_SQL = TRAILING_STATS_SQL


def attach_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Every dish row with the lagged statistics of all dishes' sales together, joined on the day.

    There are a few windows for each calendar day, so they are broadcast and
    the rows of a day are never gathered.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount")
    windows = broadcast_if_small(sliding_totals(rows, (), "day", "amount"), DIMENSION_BROADCAST_ROWS)
    return attach_window_totals(rows, windows, ()).select(*SERIES, "day", "amount", *STATS)


ATTACH_UNKEYED_SQL = f"""WITH {VALID_DISH_ROWS},
daily AS (SELECT day, SUM(amount) AS s, COUNT(amount) AS c, COUNT(*) AS r FROM valid GROUP BY day),
f AS (
  SELECT day,
    SUM(s) OVER w3 AS sum_3d, SUM(s) OVER w3 / NULLIF(SUM(c) OVER w3, 0) AS mean_3d,
    SUM(s) OVER w7 AS sum_7d, SUM(s) OVER w7 / NULLIF(SUM(c) OVER w7, 0) AS mean_7d,
    SUM(s) OVER w15 AS sum_15d, SUM(s) OVER w15 / NULLIF(SUM(c) OVER w15, 0) AS mean_15d,
    SUM(r) OVER w3 AS r3
  FROM daily
  WINDOW w3 AS (ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING))
SELECT v.store_id, v.dish_id, v.day, v.amount, f.sum_3d, f.mean_3d, f.sum_7d, f.mean_7d, f.sum_15d, f.mean_15d
FROM valid v JOIN f USING (day) WHERE f.r3 > 0"""


def next_day_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows for the two days after each series' last day, for forecasting."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount")
    return next_day_features(rows, SERIES, "day", "amount", days_ahead=(1, 2))


NEXT_DAY_FEATURE_ROWS_SQL = f"""WITH {VALID_DISH_ROWS},
last AS (SELECT store_id, dish_id, MAX(day) AS l FROM valid GROUP BY ALL),
probe AS (SELECT store_id, dish_id, CAST(l + CAST(k AS INTEGER) AS DATE) AS day FROM last, (VALUES (1), (2)) t(k)),
agg AS (
  SELECT p.store_id, p.dish_id, p.day, v.day AS vday, v.amount
  FROM probe p JOIN valid v ON v.store_id = p.store_id AND v.dish_id = p.dish_id
   AND v.day BETWEEN CAST(p.day - 16 AS DATE) AND CAST(p.day - 2 AS DATE))
SELECT store_id, dish_id, day,
  SUM(amount) FILTER (WHERE vday >= CAST(day - 4 AS DATE)) AS sum_3d,
  AVG(amount) FILTER (WHERE vday >= CAST(day - 4 AS DATE)) AS mean_3d,
  SUM(amount) FILTER (WHERE vday >= CAST(day - 8 AS DATE)) AS sum_7d,
  AVG(amount) FILTER (WHERE vday >= CAST(day - 8 AS DATE)) AS mean_7d,
  SUM(amount) AS sum_15d, AVG(amount) AS mean_15d
FROM agg GROUP BY store_id, dish_id, day
HAVING COUNT(*) FILTER (WHERE vday >= CAST(day - 4 AS DATE)) > 0"""


def store_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dish sales totalled per store, with lagged statistics of those totals."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    daily = rows.groupBy("store_id", "day").agg(F.sum("amount").alias("amount"))
    out = lagged_unique_days(daily, ("store_id",), "day", "amount")
    return out.select("store_id", "day", "amount", *STATS)


STORE_DAILY_FEATURES_SQL = f"""WITH {VALID_DISH_ROWS},
sd AS (SELECT store_id, day, SUM(amount) AS amount FROM valid GROUP BY ALL),
f AS (
  SELECT store_id, day, amount,
    SUM(amount) OVER w3 AS sum_3d, AVG(amount) OVER w3 AS mean_3d,
    SUM(amount) OVER w7 AS sum_7d, AVG(amount) OVER w7 AS mean_7d,
    SUM(amount) OVER w15 AS sum_15d, AVG(amount) OVER w15 AS mean_15d,
    COUNT(*) OVER w3 AS r3
  FROM sd
  WINDOW w3 AS (PARTITION BY store_id ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (PARTITION BY store_id ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (PARTITION BY store_id ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING))
SELECT * EXCLUDE (r3) FROM f WHERE r3 > 0"""


def city_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dish sales totalled per city, with lagged statistics of those totals.

    Rows are first totalled per (store, day), so a hot store is reduced
    map-side before anything is joined; the store-day totals then take their
    city from the stores table (broadcast after a row count) and are summed
    per (city, day). A city day's amount is the sum of its non-null amounts,
    null when there are none; days whose 3-day frame holds no city day are
    left out, as for stores. Sales of stores missing from the stores table
    belong to no city and are left out.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    store_days = rows.groupBy("store_id", "day").agg(F.sum("amount").alias("amount"))
    stores = read_table(spark, folder, "stores").select("store_id", "city_id")
    city_days = store_days.join(broadcast_if_small(stores, DIMENSION_BROADCAST_ROWS, stored=True), "store_id").groupBy(
        "city_id", "day").agg(F.sum("amount").alias("amount"))
    feats = lagged_unique_days(city_days, ("city_id",), "day", "amount")
    cities = read_table(spark, folder, "cities").select("city_id", "city_name")
    out = feats.join(broadcast_if_small(cities, DIMENSION_BROADCAST_ROWS, stored=True), "city_id", "left")
    return out.select("city_id", "city_name", "day", "amount", *STATS)


CITY_DAILY_FEATURES_SQL = f"""WITH {VALID_DISH_ROWS},
sd AS (SELECT store_id, day, SUM(amount) AS amount FROM valid GROUP BY ALL),
cd AS (SELECT st.city_id, sd.day, SUM(sd.amount) AS amount FROM sd JOIN stores st USING (store_id) GROUP BY ALL),
f AS (
  SELECT city_id, day, amount,
    SUM(amount) OVER w3 AS sum_3d, AVG(amount) OVER w3 AS mean_3d,
    SUM(amount) OVER w7 AS sum_7d, AVG(amount) OVER w7 AS mean_7d,
    SUM(amount) OVER w15 AS sum_15d, AVG(amount) OVER w15 AS mean_15d,
    COUNT(*) OVER w3 AS r3
  FROM cd
  WINDOW w3 AS (PARTITION BY city_id ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (PARTITION BY city_id ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (PARTITION BY city_id ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING))
SELECT f.city_id, c.city_name, f.day, f.amount, sum_3d, mean_3d, sum_7d, mean_7d, sum_15d, mean_15d
FROM f LEFT JOIN cities c USING (city_id) WHERE r3 > 0"""


def latest_features_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' most recent day that has lagged features, with those features."""
    per_day = trailing_stats_by_day(valid_dish_rows(read_table(spark, folder, "dish_days")), SERIES)
    latest = per_day.groupBy(*SERIES).agg(
        F.max_by(F.struct("day", *STATS), "day").alias("f")
    )
    return latest.select(*SERIES, "f.*")


LATEST_FEATURES_PER_SERIES_SQL = f"""WITH {VALID_DISH_ROWS}, {TRAILING_STATS_BODY}
SELECT DISTINCT store_id, dish_id, day, sum_3d, mean_3d, sum_7d, mean_7d, sum_15d, mean_15d
FROM stats QUALIFY day = MAX(day) OVER (PARTITION BY store_id, dish_id)"""


def features_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged 7-day features with dish, store and city attributes for reporting.

    The dimension tables are joined left, so a missing match gives nulls and
    never drops a feature row. Each is broadcast only after its row count has
    been checked.
    """
    feats = dish_feature_rows(read_table(spark, folder, "dish_days")).select(
        *SERIES, "day", "amount", "sum_7d", "mean_7d")
    menu = read_table(spark, folder, "menu").select("dish_id", "dish_name", "category")
    stores = read_table(spark, folder, "stores").select("store_id", "format", "city_id")
    cities = read_table(spark, folder, "cities").select("city_id", "city_name")
    store_attrs = stores.join(cities, "city_id", "left").select("store_id", "format", "city_name")
    out = (
        feats.join(broadcast_if_small(menu, DIMENSION_BROADCAST_ROWS, stored=True), "dish_id", "left")
        .join(broadcast_if_small(store_attrs, DIMENSION_BROADCAST_ROWS, stored=True), "store_id", "left")
    )
    return out.select(*SERIES, "day", "amount", "sum_7d", "mean_7d", "dish_name", "category",
                      "format", "city_name")


FEATURES_WITH_NAMES_SQL = f"""WITH {VALID_DISH_ROWS}, {TRAILING_STATS_BODY}
SELECT s.store_id, s.dish_id, s.day, s.amount, s.sum_7d, s.mean_7d,
       m.dish_name, m.category, st.format, c.city_name
FROM stats s
LEFT JOIN menu m ON m.dish_id = s.dish_id
LEFT JOIN stores st ON st.store_id = s.store_id
LEFT JOIN cities c ON c.city_id = st.city_id"""


def recursive_mean_forecast(spark: SparkSession, folder: str, steps: int = 14) -> DataFrame:
    """Forecast each series ``steps`` days past its data with a lagged 7-day mean
    that feeds earlier forecasts back in as history.

    Day L+k averages the values of days L+k-8 … L+k-2: known daily amounts up
    to the last day L, earlier forecasts after it. The recursion depends only on
    each series' last seven days, so every series reduces to a 7-slot history
    array that is rolled forward ``steps`` times with array expressions, in one
    pass, without a loop over Spark jobs.
    """
    from dishcast.operators.upsert import latest_daily_rows

    daily = latest_daily_rows(valid_dish_rows(read_table(spark, folder, "dish_days")))
    return recursive_mean(daily, SERIES, steps=steps)


def recursive_mean(daily: DataFrame, keys, steps: int = 14, lags: int = 7, gap_days: int = 1,
                   day: str = "day", value: str = "amount") -> DataFrame:
    """Recursive lagged-mean forecast from a table with one row per (keys, day).

    The history slots hold the values of days L-lags-gap+1 … L (null for
    missing days or null amounts); step k appends its forecast for day L+k,
    which averages the non-null slots for days L+k-lags-gap … L+k-1-gap.
    """
    span = lags + gap_days  # slots needed to look back from the newest forecast
    hist = recent_history(daily, keys, span, day, value)
    base = F.col("_hist")

    # Fold the steps: each appends the mean of the window ending gap_days before it.
    def step(acc, _k):
        vals = F.filter(F.slice(acc, F.size(acc) - F.lit(span - 1), F.lit(lags)), lambda x: x.isNotNull())
        mean = F.when(F.size(vals) > 0,
                      F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.size(vals))
        return F.concat(acc, F.array(mean))
    acc = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), base, step)
    series = hist.select(*keys, "_last", acc.alias("_path"))
    return series.select(
        *keys,
        F.posexplode(F.slice("_path", span + 1, steps)).alias("_i", "forecast"),
        "_last",
    ).select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add("_last", F.col("_i") + 1).alias(day),
        "forecast",
    )


def brand_trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity shipped per part brand, with its lagged 3-, 7- and 15-day sums and means.

    The same lagged statistics applied to order lines: lines join their part
    (Spark broadcasts the parts while their measured size allows it), are
    totalled per brand and ship day (rounded to whole units), and the daily
    series gets one window with all range frames. Lines without a brand or a ship day belong to no
    series and are left out.
    """
    lines = read_table(spark, folder, "lineitem").select("l_partkey", "l_quantity", "l_shipdate")
    parts = read_table(spark, folder, "part").select("p_partkey", "p_brand")
    joined = lines.join(parts, lines.l_partkey == parts.p_partkey)
    daily = joined.groupBy(F.col("p_brand").alias("item"), F.to_date("l_shipdate").alias("day")).agg(
        F.round(F.sum("l_quantity")).cast("bigint").alias("amount"))
    out = lagged_unique_days(daily, ("item",), "day", "amount")
    return out.select("item", "day", "amount", *STATS)


BRAND_TRAILING_STATS_SQL = """WITH daily AS (
  SELECT p_brand AS item, CAST(l_shipdate AS DATE) AS day, CAST(ROUND(SUM(l_quantity)) AS BIGINT) AS amount
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_brand IS NOT NULL AND l_shipdate IS NOT NULL
  GROUP BY 1, 2)
SELECT item, day, amount,
       CAST(SUM(amount) OVER w3 AS BIGINT) AS sum_3d, AVG(amount) OVER w3 AS mean_3d,
       CAST(SUM(amount) OVER w7 AS BIGINT) AS sum_7d, AVG(amount) OVER w7 AS mean_7d,
       CAST(SUM(amount) OVER w15 AS BIGINT) AS sum_15d, AVG(amount) OVER w15 AS mean_15d
FROM daily
WINDOW w3 AS (PARTITION BY item ORDER BY day RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
       w7 AS (PARTITION BY item ORDER BY day RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
       w15 AS (PARTITION BY item ORDER BY day RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING)
QUALIFY COUNT(*) OVER w3 > 0"""
