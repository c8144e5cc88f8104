"""Queries whose results are checked by their properties rather than one exact SQL statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from dishcast.operators.cleaning import valid_dish_rows
from dishcast.operators.upsert import latest_daily_rows
from dishcast.plans import history_queries, scoring, series_reports, ticket_queries, training
from dishcast.tables import read_table
from helpers import normalized_rows, plan_text


def test_approx_quantiles_are_values_within_rank_error(spark, small_dir):
    got = {r.store_id: r for r in series_reports.approx_amount_quantiles(spark, small_dir).collect()}
    rows = valid_dish_rows(read_table(spark, small_dir, "dish_days")).where(F.col("amount").isNotNull())
    values = {}
    for r in rows.select("store_id", "amount").collect():
        values.setdefault(r.store_id, []).append(r.amount)
    assert set(got) == set(values)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[store].n == n
        for q, est in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            assert est in vals
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_sample_is_repeatable_and_within_bounds(spark, small_dir):
    a = normalized_rows(series_reports.sampled_training_rows(spark, small_dir).collect())
    b = normalized_rows(series_reports.sampled_training_rows(spark, small_dir).collect())
    assert a == b
    population = history_queries.trailing_stats(spark, small_dir)
    n = population.count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    sizes = {(r.store_id, r.dish_id): r["count"] for r in population.groupBy("store_id", "dish_id").count().collect()}
    kept = {}
    for r in a:
        kept[r[:2]] = kept.get(r[:2], 0) + 1
    for key, size in sizes.items():
        assert abs(kept.get(key, 0) - 0.1 * size) <= 4 * math.sqrt(0.09 * size) + 1


def test_recursive_mean_matches_step_by_step(spark, small_dir):
    daily = latest_daily_rows(valid_dish_rows(read_table(spark, small_dir, "dish_days")))
    series = {}
    for r in daily.select("store_id", "dish_id", "day", "amount").collect():
        series.setdefault((r.store_id, r.dish_id), {})[r.day] = r.amount
    got = {(r.store_id, r.dish_id, r.step): (r.day, r.forecast)
           for r in history_queries.recursive_mean_forecast(spark, small_dir).collect()}
    for key, days in series.items():
        last = max(days)
        values = dict(days)
        for k in range(1, 15):
            day = last + dt.timedelta(days=k)
            window = [values.get(day - dt.timedelta(days=j)) for j in range(2, 9)]
            window = [v for v in window if v is not None]
            forecast = sum(window) / len(window) if window else None
            values[day] = forecast
            got_day, got_value = got[(*key, k)]
            assert got_day == day
            assert (got_value is None and forecast is None) or got_value == pytest.approx(forecast)


def test_models_beat_a_constant_forecast(spark, small_dir):
    preds = scoring.gbt_demand_model(spark, small_dir)
    rows = preds.where("amount <> 0").select("amount", "prediction").collect()
    assert all(math.isfinite(r.prediction) for r in rows)
    mean = sum(r.amount for r in rows) / len(rows)
    model_err = sum(abs(r.amount - r.prediction) / abs(r.amount) for r in rows)
    const_err = sum(abs(r.amount - mean) / abs(r.amount) for r in rows)
    assert model_err < const_err
    nxt = scoring.forecast_next_day(spark, small_dir).collect()
    assert nxt and all(math.isfinite(r.prediction) and r.prediction >= 0 for r in nxt)
    rows, _ = training.pooled_features(read_table(spark, small_dir, "wide_days"), training.CUTOFF,
                                       fit_on_train_only=True)
    rows = rows.dropna(subset=[*training.MODEL_FEATURES, "amount"])
    train_mean = rows.where("split = 'train'").agg(F.avg("amount")).first()[0]
    constant = rows.where("split = 'eval' AND amount <> 0").agg(
        F.avg(F.abs(F.col("amount") - train_mean) / F.abs("amount"))).first()[0]
    scores = {r.split: r.mape for r in scoring.forecast_and_score(spark, small_dir).collect()}
    assert scores["eval"] < constant
    held = scoring.eval_holdout_forecast(spark, small_dir).where("amount <> 0")
    assert held.count() > 0
    err = held.agg(F.avg(F.abs(F.col("amount") - F.col("prediction")) / F.abs("amount"))).first()[0]
    dish_train = scoring._dish_model_rows(spark, small_dir).dropna().where(F.col("day") < training.CUTOFF)
    dish_mean = dish_train.agg(F.avg("amount")).first()[0]
    dish_constant = held.agg(F.avg(F.abs(F.col("amount") - dish_mean) / F.abs("amount"))).first()[0]
    assert err < dish_constant


def test_per_series_model_scores_cover_every_evaluated_series(spark, small_dir):
    got = {(r.store_id, r.dish_id): r for r in scoring.per_series_gbt_scores(spark, small_dir).collect()}
    held = scoring.eval_holdout_forecast(spark, small_dir)
    assert set(got) == {(r.store_id, r.dish_id) for r in held.select("store_id", "dish_id").distinct().collect()}
    assert sum(r.rows_scored for r in got.values()) == held.where("amount <> 0").count()
    for r in got.values():
        if r.rows_scored:
            assert math.isfinite(r.model_mape) and math.isfinite(r.baseline_mape)
            assert r.mape_gain == pytest.approx(r.baseline_mape - r.model_mape)


def test_recursive_model_forecast_has_every_step(spark, small_dir):
    out = scoring.recursive_gbt_forecast(spark, small_dir, steps=3)
    series = valid_dish_rows(read_table(spark, small_dir, "dish_days")).select("store_id", "dish_id").distinct()
    assert out.count() == 3 * series.count()
    assert out.groupBy("store_id", "dish_id").count().where("count <> 3").count() == 0
    assert all(r.forecast is None or (math.isfinite(r.forecast) and r.forecast >= 0) for r in out.collect())


# Made-up delimited files for the loaders -------------------------------------

SPEC = """{"type": "hdfs", "trainPath": "train/*.csv", "evalPath": "eval/*.csv", "seperator": ",", "skipHead": true,
 "cols": [
  {"type": "int", "name": "store"}, {"type": "long", "name": "ticket"}, {"type": "float", "name": "discount"},
  {"type": "double", "name": "total"}, {"type": "string", "name": "channel"},
  {"type": "time", "name": "opened", "format": "yyyy/MM/dd HH:mm"},
  {"type": "multi-long", "name": "items", "seperator": ";"},
  {"type": "multi-double", "name": "prices", "seperator": ";"},
  {"type": "multi-string", "name": "tags", "seperator": "[|]"},
  {"type": "multi-time", "name": "visits", "seperator": ";", "format": "yyyy-MM-dd"}]}"""

# Made up for the test: two receipt lines, one with broken cells.
LINES = [
    "store,ticket,discount,total,channel,opened,items,prices,tags,visits",
    "7,9000000000,0.5,12.25,web,2021/03/07 18:30,4;9;;,5.5;6.75,hot|new,2021-03-01;2021-03-07",
    "x,1,,3,,2021/02/30 10:00,;4,1;;,|a,",
]


def _write(root: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_queries_plan_without_python_udfs(spark, small_dir):
    for fn in (history_queries.trailing_stats, training.pooled_training_set, ticket_queries.ticket_item_lines):
        plan = plan_text(fn(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Scan " in plan


def _dish_lines(start: dt.date, days: int, weather: str) -> list[str]:
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        out.append(f"{d.year}年{d.month}月{d.day}日,{weather},阴,{i % 30}℃,-1℃,<3级,工作日,否,{i % 7}")
    return out


def test_training_jobs_read_files_and_refuse_existing_output(spark, tmp_path):
    from dishcast.plans.training import read_series, run_per_dish_job, run_pooled_job

    root = str(tmp_path / "exports")
    # Made up for the test: two dish files of one store and one wide store file.
    _write(root, "dishes/store_id=3/dish_11.csv", _dish_lines(dt.date(2019, 7, 20), 30, "晴"))
    _write(root, "dishes/store_id=3/dish_12.csv", _dish_lines(dt.date(2019, 7, 25), 20, "多云"))
    wide = ["date,dayWeather,nightWeather,dayTemp,nightTemp,wind,isWorkday,isHoliday,dish1,amount1,dish2,amount2,dish3,amount3"]
    for i in range(25):
        d = dt.date(2019, 7, 20) + dt.timedelta(days=i)
        wide.append(f'{d.year}年{d.month}月{d.day}日,晴,阴,5℃,1℃,<3级,工作日,否,面,"1,{i:03d}",饭,{i},汤,{2 * i}')
    _write(root, "wide/store_id=3/daily.csv", wide)
    out = str(tmp_path / "out")
    paths = run_per_dish_job(spark, os.path.join(root, "dishes"), os.path.join(out, "per_dish"))
    train = spark.read.parquet(paths["train"])
    assert train.where("dish_id = 11").count() == 10  # 2019-07-22 … 2019-07-31
    assert spark.read.parquet(paths["eval"]).where("store_id = 3 AND dish_id = 12").count() == 13
    one = read_series(spark, os.path.join(out, "per_dish"), 3, 11)
    assert one.count() == 10
    assert "PartitionFilters: [isnotnull(store_id" in plan_text(one)
    pooled = run_pooled_job(spark, os.path.join(root, "wide"), os.path.join(out, "pooled"))
    rows = spark.read.parquet(pooled["train"]).collect()
    assert {r.item for r in rows} == {"面", "饭", "汤"} and len(rows) == 3 * 10
    assert spark.read.parquet(pooled["vocabulary"]).count() > 0
    with pytest.raises(Exception):
        run_pooled_job(spark, os.path.join(root, "wide"), os.path.join(out, "pooled"))


def test_lagged_statistics_use_one_window_for_all_horizons(spark, small_dir):
    plan = plan_text(history_queries.trailing_stats(spark, small_dir))
    assert plan.count("Window [") == 1 and "Expand" not in plan
    sliding = plan_text(history_queries.sliding_keyed(spark, small_dir))
    assert sliding.count("Exchange hashpartitioning") == 2  # daily totals, then series; fan-out not shuffled


def test_strict_training_job_fails_on_malformed_cells(spark, tmp_path):
    from dishcast.plans.training import run_per_dish_job

    root = str(tmp_path / "exports")
    # Made up for the test: one dish file with a deliberately impossible date.
    _write(root, "store_id=3/dish_11.csv", _dish_lines(dt.date(2019, 7, 20), 10, "晴")
           + ["2019年2月30日,晴,阴,1℃,-1℃,<3级,工作日,否,3"])
    assert spark.read.parquet(run_per_dish_job(spark, root, str(tmp_path / "lenient"))["train"]).count() == 8
    with pytest.raises(Exception):
        run_per_dish_job(spark, root, str(tmp_path / "strict"), on_error="raise")
