"""Forecasts of dish demand and their error, from lagged-mean baselines to
gradient-boosted trees.

Query functions take ``(spark, folder)``. Baseline errors have exact
``*_SQL`` statements; model outputs are checked by their properties (finite,
one per row, better than a constant forecast).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishcast.functions.parsing import month0, weekday0
from dishcast.model.demand import (
    compare_errors,
    feature_importances,
    fit_demand_model,
    mape_by,
    non_null_rows,
    predict,
)
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.history import next_day_features, recent_history, trailing_stats
from dishcast.operators.shaping import label_split, split_by_day
from dishcast.operators.sizing import materialize
from dishcast.operators.upsert import latest_daily_rows
from dishcast.plans.history_queries import SERIES, STATS, dish_feature_rows
from dishcast.plans.sql_parts import TRAILING_STATS_BODY, VALID_DISH_ROWS
from dishcast.plans.training import CUTOFF, MODEL_FEATURES, POOLED_KEYS, pooled_features, pooled_output, pooled_rows
from dishcast.tables import fresh_dir, read_table

HORIZONS = (3, 7, 15)
# Features of the per-dish demand model: calendar position and lagged statistics.
DISH_MODEL_FEATURES = ("month0", "weekday0", *STATS)


def _dish_stats(spark: SparkSession, folder: str) -> DataFrame:
    rows = dish_feature_rows(read_table(spark, folder, "dish_days"))
    return label_split(rows, CUTOFF)


def mape(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the trailing 7-day-mean forecast per split (train / eval)."""
    rows = _dish_stats(spark, folder)
    return mape_by(rows, ["split"], "amount", "mean_7d").select(
        "split", "rows_scored", "rows_skipped", "rows_unscored", "mape")


_STATS_WITH_SPLIT = f"""WITH {VALID_DISH_ROWS}, {TRAILING_STATS_BODY},
s AS (SELECT *, CASE WHEN day < DATE '{CUTOFF}' THEN 'train' ELSE 'eval' END AS split FROM stats)"""

MAPE_SQL = f"""{_STATS_WITH_SPLIT}
SELECT split,
  COUNT(*) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0) AS rows_scored,
  COUNT(*) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount = 0) AS rows_skipped,
  COUNT(*) FILTER (WHERE amount IS NULL OR mean_7d IS NULL) AS rows_unscored,
  AVG(abs(amount - mean_7d) / abs(amount)) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0)
    AS mape
FROM s GROUP BY split"""


def mape_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the trailing 7-day-mean forecast per dish series and split."""
    rows = _dish_stats(spark, folder)
    return mape_by(rows, [*SERIES, "split"], "amount", "mean_7d").select(
        *SERIES, "split", "rows_scored", "rows_skipped", "mape")


MAPE_PER_SERIES_SQL = f"""{_STATS_WITH_SPLIT}
SELECT store_id, dish_id, split,
  COUNT(*) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0) AS rows_scored,
  COUNT(*) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount = 0) AS rows_skipped,
  AVG(abs(amount - mean_7d) / abs(amount)) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0)
    AS mape
FROM s GROUP BY ALL"""


def series_forecastability(spark: SparkSession, folder: str) -> DataFrame:
    """Per dish series: how often it sells nothing, how much it varies, and the baseline's error.

    ``zero_share`` is the share of valid rows with a known amount that sold
    0; ``cv`` is the population standard deviation of those amounts over
    their mean (null when the mean is null or 0); ``rows_scored`` and
    ``baseline_mape`` score the trailing 7-day mean over all feature rows
    of the series. Series with many zero days or a high ``cv`` and a high
    baseline error are the ones a model has to earn its keep on. Both sides
    are one row per series, grouped by the same key, so the join needs no
    further shuffle of the rows.
    """
    dish_days = read_table(spark, folder, "dish_days")
    rows = valid_dish_rows(dish_days).select(*SERIES, "amount")
    spread = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.count_if(F.col("amount") == 0).cast("double"), F.count("amount")).alias("zero_share"),
        F.stddev_pop("amount").alias("_sd"), F.avg("amount").alias("_mean"))
    baseline = mape_by(dish_feature_rows(dish_days), SERIES, "amount", "mean_7d")
    out = spread.join(baseline, list(SERIES), "left")
    return out.select(
        *SERIES, "rows", "zero_share",
        F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")).alias("cv"),
        F.coalesce(F.col("rows_scored"), F.lit(0)).alias("rows_scored"),
        F.col("mape").alias("baseline_mape"))


SERIES_FORECASTABILITY_SQL = f"""{_STATS_WITH_SPLIT},
spread AS (SELECT store_id, dish_id, COUNT(*) AS rows,
                  CAST(COUNT(*) FILTER (WHERE amount = 0) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS zero_share,
                  STDDEV_POP(amount) AS sd, AVG(amount) AS m
           FROM valid GROUP BY ALL),
base AS (SELECT store_id, dish_id,
           COUNT(*) FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0) AS rows_scored,
           AVG(abs(amount - mean_7d) / abs(amount))
             FILTER (WHERE amount IS NOT NULL AND mean_7d IS NOT NULL AND amount <> 0) AS baseline_mape
         FROM s GROUP BY ALL)
SELECT spread.store_id, spread.dish_id, rows, zero_share, CASE WHEN m <> 0 THEN sd / m END AS cv,
       COALESCE(rows_scored, 0) AS rows_scored, baseline_mape
FROM spread LEFT JOIN base USING (store_id, dish_id)"""


def mape_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the 3-, 7- and 15-day trailing-mean forecasts per split."""
    rows = _dish_stats(spark, folder)
    long = rows.select("amount", "split", F.inline(F.array(*[
        F.struct(F.lit(n).alias("n_days"), F.col(f"mean_{n}d").alias("prediction")) for n in HORIZONS
    ])))
    return mape_by(long, ["n_days", "split"], "amount", "prediction").select(
        F.col("n_days").cast("int"), "split", "rows_scored", "mape")


MAPE_BY_HORIZON_SQL = f"""{_STATS_WITH_SPLIT},
l AS (SELECT 3 AS n_days, split, amount, mean_3d AS p FROM s
      UNION ALL SELECT 7, split, amount, mean_7d FROM s UNION ALL SELECT 15, split, amount, mean_15d FROM s)
SELECT CAST(n_days AS INTEGER) AS n_days, split,
  COUNT(*) FILTER (WHERE amount IS NOT NULL AND p IS NOT NULL AND amount <> 0) AS rows_scored,
  AVG(abs(amount - p) / abs(amount)) FILTER (WHERE amount IS NOT NULL AND p IS NOT NULL AND amount <> 0) AS mape
FROM l GROUP BY ALL"""


def gbt_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on all pooled rows (both splits) and their predictions.

    The fitted model is saved in the shared work folder.
    """
    rows, _ = pooled_features(read_table(spark, folder, "wide_days"))
    rows = materialize(non_null_rows(rows, [*MODEL_FEATURES, "amount"]))
    model = fit_demand_model(rows, MODEL_FEATURES, "amount")
    model.write().save(fresh_dir(spark, "gbt-demand-model"))
    return predict(model, rows, MODEL_FEATURES).select(
        "store_id", "item", "day", "split", "amount", "prediction")


def save_forecaster(model: PipelineModel, vocabulary: DataFrame, path: str) -> None:
    """Save a pooled demand model with the label vocabulary that its features need."""
    vocabulary.write.parquet(os.path.join(path, "vocabulary"))
    model.write().save(os.path.join(path, "trees"))


def score_with_saved(wide: DataFrame, path: str, first: dt.date | None = None) -> DataFrame:
    """Predict demand for raw wide rows with a forecaster saved by :func:`save_forecaster`.

    ``wide`` holds the days to score and the 16 days before them, which their
    lagged statistics need; ``first`` is the first day to return. Labels that
    the vocabulary lacks have no index, and rows with a null feature are left out.
    """
    spark = wide.sparkSession
    feats = trailing_stats(pooled_rows(wide), POOLED_KEYS, "day", "amount")
    if first is not None:
        feats = feats.where(F.col("day") >= F.lit(first))
    rows = pooled_output(feats, spark.read.parquet(os.path.join(path, "vocabulary")))
    model = PipelineModel.load(os.path.join(path, "trees"))
    features = model.stages[0].getInputCols()  # saved in the order of the fit
    scored = predict(model, rows, features).withColumn("features", F.array(*[F.col(c).cast("double") for c in features]))
    return scored.select("store_id", "item", "day", "amount", "features", "prediction")


def forecast_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on pooled training days, scored by MAPE on train and eval.

    Label indexes are fitted on training days only, so evaluation days never
    shape the features. The fitted model and its vocabulary are saved, so
    :func:`score_with_saved` can score later days.
    """
    rows, vocabulary = pooled_features(read_table(spark, folder, "wide_days"), CUTOFF, fit_on_train_only=True)
    rows = materialize(non_null_rows(rows, [*MODEL_FEATURES, "amount"]))
    train = rows.where(F.col("split") == "train")
    model = fit_demand_model(train, MODEL_FEATURES, "amount")
    save_forecaster(model, vocabulary, fresh_dir(spark, "gbt-forecast-model"))
    scored = predict(model, rows, MODEL_FEATURES)
    return mape_by(scored, ["split"], "amount", "prediction").select(
        "split", "rows_scored", "rows_skipped", "mape")


def _dish_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = dish_feature_rows(read_table(spark, folder, "dish_days"))
    return rows.withColumns({"month0": month0("day"), "weekday0": weekday0("day")})


def eval_holdout_forecast(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Boosted trees fitted on per-dish training days, predicting every evaluation row."""
    rows = materialize(non_null_rows(_dish_model_rows(spark, folder), [*DISH_MODEL_FEATURES, "amount"]))
    train, evaluation = split_by_day(rows, cutoff)
    model = fit_demand_model(train, DISH_MODEL_FEATURES, "amount")
    model.write().save(fresh_dir(spark, "gbt-holdout-model"))
    return predict(model, evaluation, DISH_MODEL_FEATURES).select(*SERIES, "day", "amount", "prediction")


def per_series_gbt_scores(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Hold-out error of the boosted per-dish model per series, next to the 7-day-mean baseline.

    One model is fitted on the training days of all series (as in
    :func:`eval_holdout_forecast`) and scored on every evaluation day; each
    series' mean absolute percentage error is then set beside that of the
    trailing 7-day mean on the same rows, to find series where the model
    loses to the baseline (``mape_gain`` below 0). Series with evaluation
    rows but none scorable keep a row with null errors.
    """
    rows = materialize(non_null_rows(_dish_model_rows(spark, folder), [*DISH_MODEL_FEATURES, "amount"]))
    train, evaluation = split_by_day(rows, cutoff)
    model = fit_demand_model(train, DISH_MODEL_FEATURES, "amount")
    scored = predict(model, evaluation, DISH_MODEL_FEATURES)
    return compare_errors(scored, SERIES, "amount", "prediction", "mean_7d").select(
        *SERIES, "rows_scored", "model_mape", "baseline_mape", "mape_gain")


def _next_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    valid = valid_dish_rows(read_table(spark, folder, "dish_days")).select(*SERIES, "day", "amount")
    nxt = next_day_features(valid, SERIES, "day", "amount", days_ahead=(1, 2))
    return nxt.withColumns({"month0": month0("day"), "weekday0": weekday0("day")})


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted demand for the two days after each series ends, from a model fitted on all history.

    Demand cannot be negative, so predictions are floored at zero.
    """
    train = materialize(non_null_rows(_dish_model_rows(spark, folder), [*DISH_MODEL_FEATURES, "amount"]))
    model = fit_demand_model(train, DISH_MODEL_FEATURES, "amount")
    scored = predict(model, _next_day_rows(spark, folder), DISH_MODEL_FEATURES)
    return scored.select(*SERIES, "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


def feature_importance_report(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Share of the fitted per-dish demand model's splits gained by each feature, ranked.

    The model is fitted on training days as in :func:`eval_holdout_forecast`;
    ``rows`` is the number of training rows it saw.
    """
    rows = materialize(non_null_rows(_dish_model_rows(spark, folder), [*DISH_MODEL_FEATURES, "amount"]))
    train = split_by_day(rows, cutoff)[0]
    model = fit_demand_model(train, DISH_MODEL_FEATURES, "amount")
    n = train.count()
    # One value per model feature.
    pairs = feature_importances(model, DISH_MODEL_FEATURES)
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    imp = spark.createDataFrame(pairs, schema)
    ranked = imp.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.select("rank", "feature", "importance", F.lit(n).cast("bigint").alias("rows"))


def recursive_gbt_forecast(spark: SparkSession, folder: str, steps: int = 14) -> DataFrame:
    """Two-week forecasts per series that feed each day's prediction back as history.

    A model is fitted on all per-dish feature rows. Each series keeps the
    values of its last 16 days (latest export per day) in an array; every step
    computes day L+k's calendar and lagged features from that array with array
    expressions, predicts, and appends the prediction. The loop runs over the
    ``steps`` days, not over series: each step is one distributed job over all
    series, checkpointed so lineage stays short.
    """
    train = materialize(non_null_rows(_dish_model_rows(spark, folder), [*DISH_MODEL_FEATURES, "amount"]))
    model = fit_demand_model(train, DISH_MODEL_FEATURES, "amount")
    daily = latest_daily_rows(valid_dish_rows(read_table(spark, folder, "dish_days")))
    span = max(HORIZONS) + 1
    state = materialize(recent_history(daily, SERIES, span).select(
        *SERIES, "_last", "_hist", F.array().cast("array<double>").alias("_path")))
    for k in range(1, steps + 1):
        day = F.date_add("_last", k)
        cols = {"day": day, "month0": month0(day), "weekday0": weekday0(day), "step": F.lit(k)}
        for n in HORIZONS:
            vals = F.filter(F.slice("_hist", F.size("_hist") - F.lit(n), F.lit(n)), lambda x: x.isNotNull())
            total = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
            cols[f"sum_{n}d"] = F.when(F.size(vals) > 0, total)
            cols[f"mean_{n}d"] = F.when(F.size(vals) > 0, total / F.size(vals))
        feats = state.withColumns(cols)
        # Score every series in one narrow pass: rows with a missing feature are
        # scored on zeros and their prediction is then masked to null.
        complete = F.lit(True)
        for c in DISH_MODEL_FEATURES:
            complete = complete & F.col(c).isNotNull()
        filled = feats.withColumn("_complete", complete).fillna(0.0, subset=list(DISH_MODEL_FEATURES))
        scored = model.transform(filled).withColumn(
            "prediction", F.when(F.col("_complete"), F.greatest(F.col("prediction"), F.lit(0.0))))
        state = materialize(scored.select(
            *SERIES, "_last",
            F.concat("_hist", F.array("prediction")).alias("_hist"),
            F.concat("_path", F.array("prediction")).alias("_path"),
        ))
    out = state.select(*SERIES, "_last", F.posexplode("_path").alias("_i", "forecast"))
    return out.select(*SERIES, (F.col("_i") + 1).cast("int").alias("step"),
                      F.date_add("_last", F.col("_i") + 1).alias("day"), "forecast")
