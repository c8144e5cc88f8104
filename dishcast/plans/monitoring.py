"""When to refit a saved model and how far to trust its baseline: drift of the
features by month, and ranges around next-day forecasts from past errors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.operators.order_statistics import order_statistics, share_rank
from dishcast.operators.sizing import materialize
from dishcast.plans.history_queries import NEXT_DAY_FEATURE_ROWS_SQL, SERIES, STATS, dish_feature_rows, next_day_feature_rows
from dishcast.plans.sql_parts import TRAILING_STATS_BODY, VALID_DISH_ROWS
from dishcast.plans.training import CUTOFF
from dishcast.tables import read_table

DRIFT_FEATURES = ("amount", *STATS)
#: Shares of rows below this count as this, so that an empty bin does not make the index infinite.
LEAST_SHARE = 0.0001


def population_stability(rows: DataFrame, features: tuple[str, ...], cutoff: dt.date, day: str = "day") -> DataFrame:
    """How far each month's values lie from those before ``cutoff``: (feature, month, rows, nulls, psi).

    The values before ``cutoff`` are cut into ten bins of equal size at exact
    order statistics; nulls are an eleventh. ``psi`` sums (m - t) ln(m / t) over
    the bins' shares of the month and of the earlier rows. It is null for a
    feature without earlier values.
    """
    stored = materialize(rows.select(day, *[F.col(c).cast("double").alias(c) for c in features]))
    long = stored.select(
        F.when(F.col(day) >= F.lit(cutoff), F.trunc(day, "month")).alias("month"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])))
    cuts = order_statistics(long.where("month is null"), ["feature"], "value", {f"c{k}": share_rank(k) for k in range(1, 10)})
    # One row for each feature.
    binned = long.join(F.broadcast(cuts), "feature", "left").withColumn("bin", sum(
        (F.coalesce((F.col(f"c{k}") < F.col("value")).cast("int"), F.lit(0)) for k in range(1, 10)), F.lit(0)))
    bins = [F.count_if(F.col("value").isNotNull() & (F.col("bin") == k)) for k in range(10)] + [F.count_if(F.col("value").isNull())]
    counts = binned.groupBy("feature", "month").agg(F.count(F.lit(1)).alias("rows"), F.array(*bins).alias("bins"))
    counts = materialize(counts)
    earlier = counts.where("month is null").select("feature", F.col("rows").alias("_rows"), F.col("bins").alias("_bins"))

    def share(bins: str, rows: str, k: int) -> Column:
        return F.greatest(F.col(bins)[k] / F.col(rows), F.lit(LEAST_SHARE))

    terms = [(share("bins", "rows", k) - share("_bins", "_rows", k)) * F.ln(share("bins", "rows", k) / share("_bins", "_rows", k))
             for k in range(11)]
    known = F.col("_bins")[10] < F.col("_rows")
    return counts.where("month is not null").join(earlier, "feature", "left").select(
        "feature", "month", "rows", F.col("bins")[10].alias("nulls"), F.when(known, sum(terms, F.lit(0.0))).alias("psi"))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of the demand features in every month since the training days."""
    return population_stability(dish_feature_rows(read_table(spark, folder, "dish_days")), DRIFT_FEATURES, CUTOFF)


FEATURE_DRIFT_REPORT_SQL = f"""WITH {VALID_DISH_ROWS}, {TRAILING_STATS_BODY},
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, day, {c} AS value FROM stats" for c in DRIFT_FEATURES)}),
ranked AS (SELECT feature, value, ROW_NUMBER() OVER (PARTITION BY feature ORDER BY value) AS place,
                  COUNT(*) OVER (PARTITION BY feature) AS n
           FROM long WHERE day < DATE '{CUTOFF}' AND value IS NOT NULL),
cuts AS (SELECT feature, value AS cut FROM ranked JOIN range(1, 10) k(k) ON place = (k * n + 9) // 10),
binned AS (SELECT feature, CASE WHEN day >= DATE '{CUTOFF}' THEN CAST(date_trunc('month', day) AS DATE) END AS month,
                  CASE WHEN value IS NULL THEN 10
                       ELSE (SELECT COUNT(*) FROM cuts WHERE cuts.feature = long.feature AND cut < value) END AS bin
           FROM long),
counts AS (SELECT feature, month, k AS bin, COUNT(*) AS rows, COUNT(*) FILTER (WHERE bin = k) AS own
           FROM binned, range(0, 11) k(k) GROUP BY ALL),
shares AS (SELECT *, greatest(own / rows, {LEAST_SHARE}) AS share FROM counts)
SELECT m.feature, m.month, m.rows, MAX(m.own) FILTER (WHERE bin = 10) AS nulls,
  CASE WHEN m.feature IN (SELECT feature FROM cuts) THEN SUM((m.share - t.share) * ln(m.share / t.share)) END AS psi
FROM shares m LEFT JOIN (SELECT * FROM shares WHERE month IS NULL) t USING (feature, bin)
WHERE m.month IS NOT NULL GROUP BY m.feature, m.month, m.rows"""


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """A likely range around the seven-day mean for the two days after each series ends.

    Nine in ten past errors of the series lie above the one that gives ``low``,
    and nine in ten do not exceed the one that gives ``high``. Sales below 0
    become 0. Series without past errors have no range.
    """
    past = dish_feature_rows(read_table(spark, folder, "dish_days"))
    errors = past.select(*SERIES, (F.col("amount") - F.col("mean_7d")).alias("error"))
    ranks = order_statistics(errors, SERIES, "error", {"least": share_rank(1), "most": share_rank(9)})
    ahead = next_day_feature_rows(spark, folder).join(ranks, list(SERIES), "left")

    def bound(error: str) -> Column:
        value = F.col("mean_7d") + F.col(error)
        return F.when(value < 0, 0.0).otherwise(value)

    return ahead.select(*SERIES, "day", F.coalesce("n", F.lit(0)).alias("errors"), F.col("mean_7d").alias("forecast"),
                        bound("least").alias("low"), bound("most").alias("high"))


FORECAST_INTERVALS_SQL = f"""WITH ahead AS ({NEXT_DAY_FEATURE_ROWS_SQL}),
{VALID_DISH_ROWS}, {TRAILING_STATS_BODY},
ranked AS (SELECT store_id, dish_id, amount - mean_7d AS error,
                  ROW_NUMBER() OVER (PARTITION BY store_id, dish_id ORDER BY amount - mean_7d) AS place,
                  COUNT(*) OVER (PARTITION BY store_id, dish_id) AS n
           FROM stats WHERE amount IS NOT NULL AND mean_7d IS NOT NULL),
ends AS (SELECT store_id, dish_id, n, MAX(error) FILTER (WHERE place = (n + 9) // 10) AS least,
                MAX(error) FILTER (WHERE place = (9 * n + 9) // 10) AS most FROM ranked GROUP BY ALL)
SELECT store_id, dish_id, day, COALESCE(n, 0) AS errors, mean_7d AS forecast,
  CASE WHEN mean_7d + least < 0 THEN 0 ELSE mean_7d + least END AS low,
  CASE WHEN mean_7d + most < 0 THEN 0 ELSE mean_7d + most END AS high
FROM ahead LEFT JOIN ends USING (store_id, dish_id)"""
