"""Features as they were known, forecast logs, models by series and month, and exact ranks."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dishcast.model.demand import feature_bins, fit_demand_model, predict
from dishcast.model.series import fit_series_models, load_series_model, predict_by_series, save_series_models
from dishcast.operators.order_statistics import order_statistics, share_rank
from dishcast.operators.point_in_time import point_in_time_stats
from dishcast.operators.shaping import with_calendar
from dishcast.plans import forecasts
from dishcast.plans.history_queries import SERIES, dish_feature_rows
from dishcast.plans.scoring import DISH_MODEL_FEATURES
from dishcast.plans.training import CUTOFF
from dishcast.tables import read_table
from helpers import normalized_rows, plan_text

START = dt.datetime(2019, 3, 1)
EXPORTS = "item int, day date, amount double, exported_at timestamp_ntz"


def exports(seed: int, count: int = 150) -> list[tuple]:
    """Made-up exports with late lines, corrections, nulls, ties and exports at midnight."""
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        day = draw.randrange(25)
        late = draw.choice([1, 1, 1, 2, 3, 5, 9, 20])
        hour = draw.choice([0, 3, 6, 23])
        rows.append((draw.randrange(2), (START + dt.timedelta(day)).date(), draw.choice([None, 1.0, 5.0, 7.0]),
                     START + dt.timedelta(day + late, hours=hour)))
    return rows + rows[:5]


def known_stats(rows: list[tuple], hours_before: int, future_days: bool) -> set[tuple]:
    """The same statistics, worked out for one day after the other."""
    out = set()
    best = lambda own: max(own, key=lambda r: (r[3], r[2] is not None, r[2] or 0))[2]
    for item in {r[0] for r in rows}:
        for shift in range(-2, 60):
            day = START + dt.timedelta(shift)
            seen = defaultdict(list)
            for r in rows:
                if r[0] == item and r[3] < day - dt.timedelta(hours=hours_before):
                    seen[(day.date() - r[1]).days].append(r)
            own = [r for r in rows if r[0] == item and r[1] == day.date()]
            if not any(back in seen for back in (2, 3, 4)) or not (own or future_days):
                continue
            stats = []
            for n in (3, 7, 15):
                values = [v for back in range(2, n + 2) if back in seen and (v := best(seen[back])) is not None]
                stats += [sum(values), sum(values) / len(values)] if values else [None, None]
            out.add((item, day.date(), best(own) if own else None, *stats))
    return out


@pytest.mark.parametrize("hours_before,future_days", [(0, False), (18, True)])
def test_known_stats_equal_a_day_by_day_count(spark, hours_before, future_days):
    for seed in range(3):
        rows = exports(seed)
        got = point_in_time_stats(spark.createDataFrame(rows, EXPORTS), ["item"], hours_before=hours_before, future_days=future_days)
        assert normalized_rows(got.collect()) == normalized_rows(known_stats(rows, hours_before, future_days))


def test_later_exports_change_no_earlier_features(spark):
    rows, noon = exports(7), START + dt.timedelta(15, hours=12)
    stats = lambda own: {r[:2]: r[3:] for r in map(tuple, point_in_time_stats(spark.createDataFrame(own, EXPORTS), ["item"]).collect()) if r[1] <= noon.date()}
    early = stats([r for r in rows if r[3] < noon])
    late = stats(rows)
    assert early and all(late[key] == value for key, value in early.items())


def test_ranks_equal_sorted_values(spark):
    draw = random.Random(1)
    rows = [(draw.choice([0, 0, 0, 1, 2, None]), draw.choice([None, float(draw.randrange(6)), draw.random()])) for _ in range(500)] + [(9, None)]
    got = order_statistics(spark.createDataFrame(rows, "k int, v double"), ["k"], "v",
                           {"low": share_rank(1), "high": share_rank(9), "none": F.col("n") + 1}).collect()
    values = defaultdict(list)
    for k, v in rows:
        if k is not None and v is not None:
            values[k].append(v)
    expect = {(k, len(v), sorted(v)[math.ceil(len(v) / 10) - 1], sorted(v)[math.ceil(9 * len(v) / 10) - 1], None) for k, v in values.items()}
    assert {tuple(r) for r in got} == expect


def test_series_models_learn_from_their_own_series(spark, tmp_path):
    draw = random.Random(2)
    rows = [(s, float(x), 3.0, float(x) * 2, float(s + 4 * x)) for s in range(4) for x in (draw.randrange(50) for _ in range(30))]
    rows += [(7, 1.0, 1.0, 1.0, 5.0), (8, 1.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, "s bigint, a double, b double, c double, amount double")
    models = fit_series_models(table, ["s"], ["a", "b", "c"])
    save_series_models(models, str(tmp_path / "models"), ["s"])
    stored = spark.read.parquet(str(tmp_path / "models"))
    scored = predict_by_series(table, stored, ["s"], ["a", "b", "c"]).collect()
    assert {r["s"] for r in scored} == {0, 1, 2, 3, 7}
    assert all(abs(r["prediction"] - r["amount"]) < 0.5 for r in scored)
    alone = load_series_model(spark, str(tmp_path / "models"), s=2)
    assert "PartitionFilters: [isnotnull(shelf" in plan_text(alone) and alone.count() == 1  # other folders are not read
    own = fit_series_models(table.where("s = 2"), ["s"], ["a", "b", "c"]).head()
    assert alone.head()["weights"] == pytest.approx(own["weights"]) and alone.head()["intercept"] == pytest.approx(own["intercept"])


def test_series_models_do_not_depend_on_batches(spark):
    draw = random.Random(4)
    rows = [(s, f"d{s % 3}", float(x), float(x % 7), x * 2 + draw.random()) for s in range(9) for x in range(3 + 4 * s)]
    table = spark.createDataFrame(rows * 2, "s bigint, d string, a double, b double, amount double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = fit_series_models(table, ["s", "d"], ["a", "b"]).orderBy("s").collect()
    old = spark.conf.get(size)
    spark.conf.set(size, 5)
    try:
        cut = fit_series_models(table, ["s", "d"], ["a", "b"]).orderBy("s").collect()
    finally:
        spark.conf.set(size, old)
    assert [r["rows"] for r in whole] == [r["rows"] for r in cut] == [2 * (3 + 4 * s) for s in range(9)]
    for x, y in zip(whole, cut):
        assert [x["intercept"], *x["weights"]] == pytest.approx([y["intercept"], *y["weights"]])


def test_merged_rows_give_the_same_trees(spark):
    draw = random.Random(5)
    rows = [(a, b / 4, a * 3 + b * b + draw.random()) for _ in range(3000) for a, b in [(draw.randrange(12), draw.randrange(-9, 20))]]
    table = spark.createDataFrame(rows, "a int, b double, amount double")
    plain, merged = (predict(fit_demand_model(table, ["a", "b"], merged_from=n), table, ["a", "b"]) for n in (len(rows), 0))
    assert merged.columns == plain.columns == ["a", "b", "amount", "prediction"]
    assert [r["prediction"] for r in merged.collect()] == pytest.approx([r["prediction"] for r in plain.collect()])


def test_bins_follow_the_values(spark):
    table = spark.range(100_000).select(
        F.greatest(F.col("id") - 50_000, F.lit(0)).alias("half"), (F.col("id") % 5).alias("few"), F.lit(7).alias("one"))
    half, few, one = feature_bins(table, ["half", "few", "one"]).getSplitsArray()
    assert len(half) == 33 and few[1:-1] == [0.5, 1.5, 2.5, 3.5] and one[1:-1] == [7.0]
    counts = feature_bins(table, ["half", "few", "one"]).transform(table.where("half > 0")).groupBy("_bin_half").count().collect()
    assert max(r["count"] for r in counts) < 2000


def test_dish_models_beat_each_dish_mean(spark, mid_dir):
    rows = forecasts.per_dish_models(spark, mid_dir).where("split = 'train'")
    mean = rows.groupBy(*SERIES).agg(F.avg("amount").alias("mean"))
    errors = rows.join(mean, list(SERIES)).groupBy(*SERIES).agg(
        F.sum((F.col("amount") - F.col("prediction")) ** 2).alias("own"), F.sum((F.col("amount") - F.col("mean")) ** 2).alias("plain")).collect()
    assert errors and all(r["own"] <= 1.001 * r["plain"] + 0.001 for r in errors)
    assert sum(r["own"] for r in errors) < 0.9 * sum(r["plain"] for r in errors)


def test_a_night_run_again_replaces_its_own_forecasts_only(spark, small_dir, tmp_path):
    dish_days = read_table(spark, small_dir, "dish_days")
    rows = with_calendar(dish_feature_rows(dish_days, last=CUTOFF))
    model = fit_demand_model(rows, DISH_MODEL_FEATURES)
    first, last = CUTOFF, CUTOFF + dt.timedelta(3)
    all_nights = forecasts.nightly_forecasts(dish_days, model, first, last)
    path = str(tmp_path / "log")
    forecasts.log_forecasts(all_nights, path, first, last)
    night = first + dt.timedelta(1)
    again = forecasts.nightly_forecasts(dish_days, model, night, night)
    assert normalized_rows(again.collect()) == normalized_rows(all_nights.where(F.col("night") == night).collect()) != []
    forecasts.log_forecasts(again.withColumn("prediction", F.lit(-1.0)), path, night, night)
    logged = forecasts.read_forecast_log(spark, path, all_nights)
    assert {r["night"] for r in logged.where("prediction = -1").collect()} == {night}
    assert normalized_rows(logged.drop("prediction").collect()) == normalized_rows(all_nights.drop("prediction").collect())


def mean_error(rows, cutoff: dt.date, scored) -> float:
    """The error of always predicting the mean amount of the days before ``cutoff``."""
    mean = rows.where(F.col("day") < F.lit(cutoff)).agg(F.avg("amount")).head()[0]
    return scored.where("amount <> 0").agg(F.avg(F.abs(F.col("amount") - mean) / F.abs("amount"))).head()[0]


def test_backtest_beats_the_mean_in_every_month(spark, small_dir):
    rows = dish_feature_rows(read_table(spark, small_dir, "dish_days")).dropna()
    got = forecasts.walk_forward_backtest(spark, small_dir).collect()
    assert [r["month"].month for r in got] == [8, 9, 10, 11, 12]
    for r in got:
        own = rows.where(F.trunc("day", "month") == F.lit(r["month"]))
        assert r["rows_fitted"] == rows.where(F.col("day") < F.lit(r["month"])).count()
        assert r["rows_scored"] + r["rows_skipped"] == own.count()
        assert r["mape"] < mean_error(rows, r["month"], own)


def test_the_selected_model_has_the_least_error(spark, small_dir):
    got = forecasts.model_selection(spark, small_dir).collect()
    assert [(r["feature_set"], r["depth"]) for r in got] == [(s, d) for s in ("base", "calendar", "weather") for d in (3, 5)]
    (chosen,) = [r for r in got if r["chosen"]]
    assert chosen["valid_mape"] == min(r["valid_mape"] for r in got) and math.isfinite(chosen["eval_mape"])
    assert all(r["eval_mape"] is None for r in got if not r["chosen"])


def test_scores_from_saved_files_cover_every_later_row(spark, small_dir):
    got = forecasts.saved_model_scoring(spark, small_dir)
    assert got.columns == ["store_id", "item", "day", "features", "amount", "prediction"]
    assert got.where("prediction is null or size(features) <> 8").count() == 0 < got.count()
    assert got.agg(F.min("day")).head()[0] == CUTOFF
    same = got.groupBy("features").agg(F.count_distinct("prediction").alias("n"))
    assert same.where("n > 1").count() == 0
