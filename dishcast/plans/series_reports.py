"""Reports over per-dish daily series: coverage, repeats, catalogs, rankings,
distributions, weather and holiday effects, and a repeatable sample.

Query functions take ``(spark, folder)``; ``*_SQL`` constants restate exact
results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishcast.functions.parsing import trim_label, weekday0
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.history import trailing_stats_by_day
from dishcast.operators.sizing import broadcast_if_small
from dishcast.plans.history_queries import DIMENSION_BROADCAST_ROWS, SERIES, STATS
from dishcast.plans.sql_parts import VALID_DISH_ROWS, trimmed
from dishcast.tables import read_table

# Quantiles of daily amounts reported per store.
QUANTILES = (0.5, 0.9, 0.99)
# Sketch accuracy of percentile_approx: relative rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
# The label of a holiday in the export files.
HOLIDAY_YES = "是"


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: day range, days present and missing, longest run of missing days."""
    days = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day").distinct()
    w = Window.partitionBy(*SERIES).orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)) - 1)
    out = gaps.groupBy(*SERIES).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    return out.select(
        *SERIES, "first_day", "last_day", "days_present",
        (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        "longest_gap",
    )


SERIES_GAP_REPORT_SQL = f"""WITH {VALID_DISH_ROWS},
d AS (SELECT DISTINCT store_id, dish_id, day FROM valid),
g AS (SELECT *, day - LAG(day) OVER (PARTITION BY store_id, dish_id ORDER BY day) - 1 AS gap FROM d)
SELECT store_id, dish_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days_present,
       CAST(MAX(day) - MIN(day) + 1 - COUNT(*) AS BIGINT) AS days_missing,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY store_id, dish_id"""


def repeated_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dish-days that occur more than once: re-deliveries versus corrections."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    out = rows.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )
    return out.where(F.col("rows") >= 2).withColumn("amounts", F.col("amounts").cast("bigint"))


REPEATED_DAY_REPORT_SQL = f"""WITH {VALID_DISH_ROWS}
SELECT store_id, dish_id, day, COUNT(*) AS rows,
       CAST(COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS amounts,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       MIN(exported_at) AS first_export, MAX(exported_at) AS last_export
FROM valid GROUP BY store_id, dish_id, day HAVING COUNT(*) >= 2"""


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every dish series with its menu name and category, size, day range and total."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    per_series = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("amount").alias("total"),
    )
    menu = read_table(spark, folder, "menu").select("dish_id", "dish_name", "category")
    out = per_series.join(broadcast_if_small(menu, DIMENSION_BROADCAST_ROWS, stored=True), "dish_id", "left")
    return out.select(*SERIES, "dish_name", "category", "rows", "first_day", "last_day", "total")


SERIES_CATALOG_SQL = f"""WITH {VALID_DISH_ROWS},
s AS (SELECT store_id, dish_id, COUNT(*) AS rows, MIN(day) AS first_day, MAX(day) AS last_day,
             SUM(amount) AS total FROM valid GROUP BY ALL)
SELECT s.store_id, s.dish_id, m.dish_name, m.category, s.rows, s.first_day, s.last_day, s.total
FROM s LEFT JOIN menu m USING (dish_id)"""


def top_dishes_per_store(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each store's ``k`` best-selling dishes by total units, with their menu names.

    The rank filter lets Spark keep only the top ``k`` rows per store within
    each task before the shuffle (a window group limit).
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    totals = rows.groupBy(*SERIES).agg(F.sum("amount").alias("total")).where(F.col("total").isNotNull())
    w = Window.partitionBy("store_id").orderBy(F.desc("total"), F.asc("dish_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    menu = read_table(spark, folder, "menu").select("dish_id", "dish_name")
    out = ranked.join(broadcast_if_small(menu, DIMENSION_BROADCAST_ROWS, stored=True), "dish_id", "left")
    return out.select("store_id", "rank", "dish_id", "dish_name", "total")


TOP_DISHES_PER_STORE_SQL = f"""WITH {VALID_DISH_ROWS},
t AS (SELECT store_id, dish_id, SUM(amount) AS total FROM valid GROUP BY ALL HAVING SUM(amount) IS NOT NULL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY total DESC, dish_id) AS INTEGER) AS rank
      FROM t)
SELECT r.store_id, r.rank, r.dish_id, m.dish_name, r.total
FROM r LEFT JOIN menu m USING (dish_id) WHERE r.rank <= 5"""


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: exact count and sketch estimates of the 50th, 90th and 99th percentiles.

    ``percentile_approx`` merges per-task sketches, so a hot store is never
    gathered into one task; each estimate is one of the store's values.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).where(F.col("amount").isNotNull())
    out = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select("store_id", "n", *[F.col("_q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)])


def _store_days(rows: DataFrame) -> DataFrame:
    """One row per (store, day) with the total of non-null amounts."""
    return rows.groupBy("store_id", "day").agg(F.sum("amount").alias("total"))


def store_weather_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily dish sales of each store under each day-weather label."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).withColumn(
        "label", trim_label("day_weather"))
    label_counts = rows.where(F.col("label").isNotNull()).groupBy("store_id", "day", "label").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("store_id", "day").orderBy(F.desc("_n"), F.asc("label"))
    day_label = label_counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "store_id", "day", F.col("label").alias("day_weather"))
    days = _store_days(rows).join(day_label, ["store_id", "day"])
    return days.groupBy("store_id", "day_weather").agg(
        F.count(F.lit(1)).alias("days"), F.avg("total").alias("mean_total"))


STORE_WEATHER_EFFECT_SQL = f"""WITH {VALID_DISH_ROWS},
v AS (SELECT *, {trimmed('day_weather')} AS label FROM valid),
tot AS (SELECT store_id, day, SUM(amount) AS total FROM v GROUP BY ALL),
lc AS (SELECT store_id, day, label, COUNT(*) AS n FROM v WHERE label IS NOT NULL GROUP BY ALL),
dl AS (SELECT store_id, day, label FROM lc
       QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, day ORDER BY n DESC, label) = 1)
SELECT tot.store_id, dl.label AS day_weather, COUNT(*) AS days, AVG(total) AS mean_total
FROM tot JOIN dl USING (store_id, day) GROUP BY tot.store_id, dl.label"""


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily dish sales per store and weekday, and each weekday's ratio to the store's daily mean.

    Store days are (store, day) totals of non-null amounts; ``weekday0``
    counts from Sunday = 0, as in the feature rows. ``ratio`` is the
    weekday's mean over the mean of all the store's days (null when that is
    null or 0). The store mean is summed from the at most seven weekday rows
    of a store with a window, so no join is needed.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    days = _store_days(rows).withColumn("weekday0", weekday0("day").cast("int"))
    by_weekday = days.groupBy("store_id", "weekday0").agg(
        F.count(F.lit(1)).alias("days"), F.sum("total").alias("_sum"), F.count("total").alias("_n"))
    store = Window.partitionBy("store_id")
    store_mean = F.try_divide(F.sum("_sum").over(store).cast("double"), F.sum("_n").over(store))
    mean_total = F.try_divide(F.col("_sum").cast("double"), F.col("_n"))
    return by_weekday.select(
        "store_id", "weekday0", "days", mean_total.alias("mean_total"),
        F.when(store_mean != 0, mean_total / store_mean).alias("ratio"))


WEEKDAY_PROFILE_SQL = f"""WITH {VALID_DISH_ROWS},
d AS (SELECT store_id, day, CAST(dayofweek(day) AS INTEGER) AS weekday0, SUM(amount) AS total
      FROM valid GROUP BY store_id, day),
s AS (SELECT store_id, AVG(total) AS store_mean FROM d GROUP BY store_id),
w AS (SELECT store_id, weekday0, COUNT(*) AS days, AVG(total) AS mean_total FROM d GROUP BY ALL)
SELECT w.store_id, weekday0, days, mean_total,
       CASE WHEN store_mean <> 0 THEN mean_total / store_mean END AS ratio
FROM w JOIN s USING (store_id)"""


def holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: mean daily dish sales on holidays versus other days, and their ratio."""
    rows = valid_dish_rows(read_table(spark, folder, "dish_days"))
    days = rows.groupBy("store_id", "day").agg(
        F.sum("amount").alias("total"),
        F.coalesce(F.bool_or(trim_label("is_holiday") == F.lit(HOLIDAY_YES)), F.lit(False)).alias("_hol"),
    )
    out = days.groupBy("store_id").agg(
        F.count_if("_hol").alias("holiday_days"),
        F.count_if(~F.col("_hol")).alias("ordinary_days"),
        F.avg(F.when(F.col("_hol"), F.col("total"))).alias("holiday_mean"),
        F.avg(F.when(~F.col("_hol"), F.col("total"))).alias("ordinary_mean"),
    )
    return out.withColumn(
        "uplift",
        F.when(F.col("ordinary_mean") != 0, F.col("holiday_mean") / F.col("ordinary_mean")),
    )


HOLIDAY_UPLIFT_SQL = f"""WITH {VALID_DISH_ROWS},
d AS (SELECT store_id, day, SUM(amount) AS total,
             COALESCE(BOOL_OR({trimmed('is_holiday')} = '{HOLIDAY_YES}'), false) AS hol
      FROM valid GROUP BY ALL),
s AS (SELECT store_id, COUNT(*) FILTER (WHERE hol) AS holiday_days,
             COUNT(*) FILTER (WHERE NOT hol) AS ordinary_days,
             AVG(total) FILTER (WHERE hol) AS holiday_mean,
             AVG(total) FILTER (WHERE NOT hol) AS ordinary_mean FROM d GROUP BY store_id)
SELECT *, CASE WHEN ordinary_mean <> 0 THEN holiday_mean / ordinary_mean END AS uplift FROM s"""


# Copies of one row whose draws are evaluated by one task.
SAMPLE_CHUNK = 100_000


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    Identical rows are first counted together (map-side, so a row delivered
    millions of times is one aggregate row per task). Copy ``i`` of a row is
    kept when a hash of the seed, the row and ``i`` falls below
    ``fraction``. Rows with more than ``SAMPLE_CHUNK`` copies are split into
    chunks that are spread over tasks, so no task draws for an unbounded
    group; all others are drawn where they were counted. The sample depends neither on partitioning nor on task
    order, and a row is kept at most as often as it occurs.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    few = counted.where(F.col("_copies") <= SAMPLE_CHUNK).withColumn("_chunk", F.lit(0).cast("long"))
    many = counted.where(F.col("_copies") > SAMPLE_CHUNK).withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / SAMPLE_CHUNK).cast("long"))))
    spread = few.unionByName(many.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk"))))
    first = F.col("_chunk") * SAMPLE_CHUNK + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * SAMPLE_CHUNK)

    def kept_if_drawn(acc, i):
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], i)
        u = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
        return acc + F.when(u < fraction, F.lit(1)).otherwise(F.lit(0))

    kept = F.aggregate(F.sequence(first, last), F.lit(0), kept_if_drawn)
    drawn = spread.withColumn("_kept", kept).where(F.col("_kept") > 0)
    return drawn.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_kept"))).alias("_copy")).drop("_copy")


def sampled_training_rows(spark: SparkSession, folder: str, fraction: float = 0.1,
                          seed: int = 20190801) -> DataFrame:
    """A repeatable 10% Bernoulli sample of per-dish feature rows, drawn per series.

    Every row is drawn on its own with the same probability, so each series
    is sampled separately at the same rate (stratified by series). The draw
    comes first and needs only series, day and amount; features are then
    attached to the drawn rows alone, and days without features fall away.
    """
    rows = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount")
    features = trailing_stats_by_day(rows, SERIES).drop("rows")
    return sample_rows(rows, fraction, seed).join(features, [*SERIES, "day"]).select(*SERIES, "day", "amount", *STATS)
