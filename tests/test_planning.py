"""Planning operators against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from dishcast.operators.reconcile import reconcile
from dishcast.plans.planning import bucketed_feature_join, reconciled_forecasts, with_spikes
from dishcast.plans.ticket_queries import export_vs_receipt_reconciliation, ticket_demand_features
from helpers import plan_text


def test_reconciled_values_are_the_nearest_that_add_up(spark):
    # One city with two stores; the second store has a single dish.
    dishes = [(1, 1, 1, 10.0), (1, 1, 2, 20.0), (1, 2, 1, -3.0)]
    stores, cities = [(1, 1, 36.0), (1, 2, 4.0)], [(1, 33.0)]
    out = reconcile(spark.createDataFrame(dishes, "city int, store int, dish int, base double"),
                    spark.createDataFrame(stores, "city int, store int, base double"),
                    spark.createDataFrame(cities, "city int, base double"), ["city", "store"], ["city"])
    got = np.concatenate([[r["forecast"] for r in level.orderBy(*level.columns[:-2]).collect()] for level in out])
    # Every consistent set of values is a sum over the dishes; least squares finds the nearest.
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]], float)
    base = np.array([10, 20, -3, 36, 4, 33.0])
    assert got == pytest.approx(sums @ np.linalg.lstsq(sums, base, rcond=None)[0])


def test_one_store_example(spark):
    out = reconcile(spark.createDataFrame([(1, 1, 10.0), (1, 1, 20.0)], "city int, store int, base double"),
                    spark.createDataFrame([(1, 1, 36.0)], "city int, store int, base double"),
                    spark.createDataFrame([(1, 33.0)], "city int, base double"), ["city", "store"], ["city"])
    assert [sorted(round(r["forecast"], 9) for r in level.collect()) for level in out] == [[11.8, 21.8], [33.6], [33.6]]


def test_reconciled_forecasts_add_up(spark, small_dir):
    rows = reconciled_forecasts(spark, small_dir).toPandas()
    by = {level: part for level, part in rows.groupby("level")}
    assert set(by) == {"dish", "store", "city"}
    for low, high, keys in (("dish", "store", ["store_id", "day"]), ("store", "city", ["city_id", "day"])):
        sums = by[low].groupby(keys)["forecast"].sum()
        above = by[high].set_index(keys)["forecast"]
        assert len(sums) == len(above)
        assert np.allclose(sums.sort_index(), above.sort_index())
    assert not rows.duplicated(["level", "city_id", "store_id", "dish_id", "day"]).any()


def test_usual_day_is_the_median_and_a_spike_needs_one(spark):
    start = dt.date(2020, 1, 1)
    amounts = [4.0, None, 6.0, 100.0, 5.0, 31.0]
    rows = spark.createDataFrame([(1, start + dt.timedelta(days=i), a) for i, a in enumerate(amounts)], "id int, day date, amount double")
    got = [(r["usual"], r["is_spike"]) for r in with_spikes(rows, ["id"]).orderBy("day").collect()]
    assert got == [(None, False), (None, False), (4.0, False), (4.0, True), (5.0, False), (6.0, True)]


def test_stored_features_join_without_a_shuffle(spark, small_dir):
    joined = bucketed_feature_join(spark, small_dir)
    plan = plan_text(joined)
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert joined.count() > 0


def test_receipt_features_and_comparison_move_only_what_they_need(spark, tmp_path):
    at = dt.datetime(2020, 1, 9)
    receipts = [(k, 1, f"2020/01/0{k} 12:00", "5;5", at) for k in (1, 2, 3, 5)]  # made up for the test
    spark.createDataFrame(receipts, "ticket_id bigint, store_id bigint, opened string, items string, exported_at timestamp_ntz").write.parquet(
        str(tmp_path / "tickets.parquet"))
    labels = ("day_weather", "night_weather", "day_temp", "night_temp", "wind", "is_workday", "is_holiday")
    line = ("dishes/store_id=1/dish_5.csv", 1, at, "2020年1月5日", *["x"] * 7, 3.0)
    spark.createDataFrame([line], "file_name string, store_id bigint, exported_at timestamp_ntz, date_text string, "
                          + "".join(f"{c} string, " for c in labels) + "amount double").write.parquet(str(tmp_path / "dish_days.parquet"))
    features = ticket_demand_features(spark, str(tmp_path))
    assert "Join" not in plan_text(features)  # one row a day needs no way back to the single rows
    assert [(r["day"].day, r["sum_3d"], r["mean_7d"]) for r in features.orderBy("day").collect()] == [(3, 2, 2.0), (5, 6, 2.0)]
    compared = export_vs_receipt_reconciliation(spark, str(tmp_path))
    assert not any(c in plan_text(compared) for c in labels)
    assert [r["difference"] for r in compared.orderBy("day").collect()] == [None, None, None, 1.0]
