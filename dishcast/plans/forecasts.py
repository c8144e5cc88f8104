"""Running and judging forecasts: features as they were known, nightly runs with a
log, a model for each dish, backtests by month, and the choice of a model.

Query functions take ``(spark, folder)``. Those that fit trees are checked by
their properties; ``POINT_IN_TIME_FEATURES_SQL`` states its result exactly.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.model.demand import fit_demand_model, mape_by, non_null_rows, predict
from dishcast.model.series import fit_series_models, predict_by_series, save_series_models
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.point_in_time import point_in_time_stats
from dishcast.operators.shaping import label_split, with_calendar
from dishcast.operators.sizing import materialize
from dishcast.plans.history_queries import SERIES, STATS, dish_feature_rows
from dishcast.plans.scoring import DISH_MODEL_FEATURES, save_forecaster, score_with_saved
from dishcast.plans.sql_parts import VALID_DISH_ROWS
from dishcast.plans.training import CUTOFF, MODEL_FEATURES, pooled_features
from dishcast.sinks.day_table import read_days, replace_days
from dishcast.tables import fresh_dir, read_table

#: Models that are fitted at the same time; each fit is itself spread over the cluster.
FITS_AT_ONCE = 3


def at_once(spark: SparkSession, work: Callable, items: Sequence) -> list:
    """``work`` on every item, a few at a time, in order."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged statistics of every dish-day from exports made before that day began.

    Corrections and late lines count only for days after their export, so
    training rows hold what a forecast could know.
    """
    return point_in_time_stats(valid_dish_rows(read_table(spark, folder, "dish_days")), SERIES)


_LATEST = "ORDER BY exported_at DESC, amount DESC NULLS LAST"
_KNOWN = {n: f"FILTER (WHERE past >= CAST(day - {n + 1} AS DATE))" for n in (3, 7, 15)}
POINT_IN_TIME_FEATURES_SQL = f"""WITH {VALID_DISH_ROWS},
own AS (SELECT store_id, dish_id, day, amount FROM valid
        QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, dish_id, day {_LATEST}) = 1),
known AS (SELECT o.store_id, o.dish_id, o.day, o.amount AS own_amount, v.day AS past, v.amount
          FROM own o JOIN valid v ON v.store_id = o.store_id AND v.dish_id = o.dish_id
            AND v.day BETWEEN CAST(o.day - 16 AS DATE) AND CAST(o.day - 2 AS DATE) AND v.exported_at < o.day
          QUALIFY ROW_NUMBER() OVER (PARTITION BY o.store_id, o.dish_id, o.day, v.day
                                     ORDER BY v.exported_at DESC, v.amount DESC NULLS LAST) = 1)
SELECT store_id, dish_id, day, ANY_VALUE(own_amount) AS amount,
  {', '.join(f'SUM(amount) {k} AS sum_{n}d, AVG(amount) {k} AS mean_{n}d' for n, k in _KNOWN.items())}
FROM known GROUP BY store_id, dish_id, day HAVING COUNT(*) {_KNOWN[3]} > 0"""


# Nightly runs ------------------------------------------------------------------

def nightly_forecasts(dish_days: DataFrame, model: PipelineModel, first: dt.date, last: dt.date) -> DataFrame:
    """Forecasts that the runs of nights ``first`` to ``last`` make for the day after each.

    A run starts at six in the morning and knows only earlier exports. It
    forecasts every dish that has a known row for one of the three days before.
    All nights are computed together; each gives what a run of its own gives,
    from the rows of the 15 days before it. ``actual`` is what was sold by the
    latest export, if any.
    """
    rows = valid_dish_rows(dish_days).where(
        F.col("day").between(F.lit(first - dt.timedelta(days=15)), F.lit(last + dt.timedelta(days=1))))
    # The run for day D is 18 hours before D begins.
    stats = with_calendar(point_in_time_stats(rows, SERIES, hours_before=18, future_days=True))
    nights = stats.withColumn("night", F.date_sub("day", 1)).where(F.col("night").between(F.lit(first), F.lit(last)))
    scored = predict(model, nights, DISH_MODEL_FEATURES)
    features = F.array(*[F.col(c).cast("double") for c in DISH_MODEL_FEATURES])
    return scored.select("night", *SERIES, "day", features.alias("features"), "prediction", F.col("amount").alias("actual"))


def log_forecasts(forecasts: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Put the forecasts of nights ``first`` to ``last`` into the log at ``path``, in place of those it has for them."""
    replace_days(forecasts.withColumnsRenamed({"day": "target", "night": "day"}), path, first, last)


def read_forecast_log(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All logged forecasts, with the columns of ``like``."""
    renamed = like.withColumnsRenamed({"day": "target", "night": "day"})
    return read_days(spark, path, renamed.schema).withColumnsRenamed({"day": "night", "target": "day"}).select(like.columns)


def nightly_forecast_run(spark: SparkSession, folder: str, first: dt.date = CUTOFF) -> DataFrame:
    """Replay every nightly run since ``first`` and return the forecast log.

    The model is fitted once, on features as they were known before ``first``,
    and saved. The last night is then run again, as after a failure, which
    replaces its forecasts only.
    """
    dish_days = read_table(spark, folder, "dish_days")
    valid = valid_dish_rows(dish_days).where(F.col("day") < F.lit(first))
    path = fresh_dir(spark, "nightly-run")
    model = fit_demand_model(with_calendar(point_in_time_stats(valid, SERIES)), DISH_MODEL_FEATURES)
    model.write().save(os.path.join(path, "model"))
    saved = PipelineModel.load(os.path.join(path, "model"))

    last = valid_dish_rows(dish_days).agg(F.max("day")).head()[0] or first
    forecasts = nightly_forecasts(dish_days, saved, first, max(first, last))
    log = os.path.join(path, "log")
    log_forecasts(forecasts, log, first, max(first, last))
    log_forecasts(nightly_forecasts(dish_days, saved, last, last), log, last, last)
    return read_forecast_log(spark, log, forecasts).where(F.col("night").between(F.lit(first), F.lit(last)))


# Models by series, by month and by choice ----------------------------------------

def _dish_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_calendar(dish_feature_rows(read_table(spark, folder, "dish_days")))
    return non_null_rows(rows, [*DISH_MODEL_FEATURES, "amount"])


#: A linear model needs a weight for each weekday; Sunday goes without.
SERIES_FEATURES = ("month0", *(f"weekday_{k}" for k in range(1, 7)), *STATS)


def per_dish_models(spark: SparkSession, folder: str) -> DataFrame:
    """A linear model for each dish series from its own training days, and its predictions for all its days.

    The models are saved; :func:`dishcast.model.series.load_series_model` reads
    a single one.
    """
    days = _dish_rows(spark, folder).withColumns({f"weekday_{k}": (F.col("weekday0") == k).cast("int") for k in range(1, 7)})
    rows = label_split(materialize(days), CUTOFF)
    path = fresh_dir(spark, "dish-models")
    save_series_models(materialize(fit_series_models(rows.where("split = 'train'"), SERIES, SERIES_FEATURES)), path, SERIES)
    scored = predict_by_series(rows, spark.read.parquet(path), SERIES, SERIES_FEATURES)
    return scored.select(*SERIES, "day", "split", "amount", "prediction")


def walk_forward_backtest(spark: SparkSession, folder: str, first: dt.date = CUTOFF) -> DataFrame:
    """Error of the demand model month by month, each time refitted on all earlier days.

    ``baseline_mape`` is the error of the seven-day mean on the same rows. A
    month without earlier days has no model and a null ``mape``.
    """
    rows = materialize(_dish_rows(spark, folder).withColumn("month", F.trunc("day", "month")))
    months = [r[0] for r in rows.select("month").where(F.col("month") >= F.lit(first)).distinct().orderBy("month").collect()]

    def score(month: dt.date) -> tuple:
        earlier, own = rows.where(F.col("day") < F.lit(month)), rows.where(F.col("month") == F.lit(month))
        fitted = earlier.count()
        baseline = mape_by(own, ["month"], prediction="mean_7d").head()
        mape = None
        if fitted:
            mape = mape_by(predict(fit_demand_model(earlier, DISH_MODEL_FEATURES), own, DISH_MODEL_FEATURES), ["month"]).head()["mape"]
        return month, fitted, baseline["rows_scored"], baseline["rows_skipped"], mape, baseline["mape"]

    schema = "month date, rows_fitted bigint, rows_scored bigint, rows_skipped bigint, mape double, baseline_mape double"
    return spark.createDataFrame(at_once(spark, score, months), schema)


FEATURE_SETS = {
    "base": MODEL_FEATURES,
    "calendar": (*MODEL_FEATURES, "month0", "weekday0"),
    "weather": (*MODEL_FEATURES, "month0", "weekday0", "day_temp", "night_temp", "day_weather_idx", "night_weather_idx", "wind_idx"),
}
DEPTHS = (3, 5)


def model_selection(spark: SparkSession, folder: str, held_out: dt.date = dt.date(2019, 7, 1), cutoff: dt.date = CUTOFF) -> DataFrame:
    """Compare feature sets and tree depths on a held-out month, then refit and save the best.

    Candidates learn from the days before ``held_out`` and are scored on those
    from there to ``cutoff``. The one with the lowest error, the earlier and
    shallower on ties, is fitted again on all days before ``cutoff`` and scored
    on the later ones. All candidates see the same rows.
    """
    rows, _ = pooled_features(read_table(spark, folder, "wide_days"))
    rows = materialize(non_null_rows(rows, [*FEATURE_SETS["weather"], "amount"]))
    before, after = (lambda day: F.col("day") < F.lit(day)), (lambda day: F.col("day") >= F.lit(day))

    def error(features: Sequence[str], depth: int, fitted: DataFrame, scored: DataFrame) -> tuple[PipelineModel | None, int, float | None]:
        if fitted.isEmpty():
            return None, mape_by(scored, [], prediction="amount").head()["rows_scored"], None
        model = fit_demand_model(fitted, features, depth=depth)
        own = mape_by(predict(model, scored, features), []).head()
        return model, own["rows_scored"], own["mape"]

    held = rows.where(after(held_out) & before(cutoff))
    options = [(name, depth) for name in FEATURE_SETS for depth in DEPTHS]
    early = rows.where(before(held_out))
    found = at_once(spark, lambda option: error(FEATURE_SETS[option[0]], option[1], early, held)[1:], options)
    best = min(range(len(options)), key=lambda i: (found[i][1] is None, found[i][1] or 0.0, i))
    name, depth = options[best]
    model, _, later = error(FEATURE_SETS[name], depth, rows.where(before(cutoff)), rows.where(after(cutoff)))
    if model is not None:
        model.write().save(fresh_dir(spark, "selected-model"))
    out = [(*options[i], *found[i], i == best, later if i == best else None) for i in range(len(options))]
    return spark.createDataFrame(
        out, "feature_set string, depth int, rows_scored bigint, valid_mape double, chosen boolean, eval_mape double")


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a pooled demand model with its vocabulary, then predict later days from the saved files alone."""
    wide = read_table(spark, folder, "wide_days")
    rows, vocabulary = pooled_features(wide, CUTOFF, fit_on_train_only=True)
    path = fresh_dir(spark, "saved-forecaster")
    save_forecaster(fit_demand_model(rows.where("split = 'train'"), MODEL_FEATURES), vocabulary, path)
    return score_with_saved(wide, path, CUTOFF).select("store_id", "item", "day", "features", "amount", "prediction")
