"""Tables and models that are written, partly replaced and read again."""

from __future__ import annotations

import datetime as dt
import os
import random
import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dishcast.model.demand import fit_demand_model, non_null_rows, predict
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.plans import scoring, training
from dishcast.sinks import day_table
from dishcast.sinks.daily_table import current_daily_table, merge_batch
from dishcast.sinks.day_table import live_ranges, merge_writes, read_days, replace_days
from dishcast.sinks.keyed_versions import  read_compared, read_version, write_version
from dishcast.tables import read_table
from helpers import normalized_rows, plan_text


def _day(n: int) -> dt.date:
    return dt.date(2019, 8, n)


def test_replaced_days_are_complete_and_other_days_keep_their_files(spark, tmp_path):
    path = str(tmp_path / "by-day")
    old = spark.createDataFrame([(k, _day(k)) for k in (1, 2, 3, 4)] + [(5, None)], "n int, day date")
    replace_days(old, path)
    files = {f for f in read_days(spark, path, old.schema).inputFiles()}
    new = spark.createDataFrame([(20, _day(2)), (40, _day(4))], "n int, day date")
    for _ in range(2):  # day 3 has no rows any more; day 4 is outside the range
        replace_days(new, path, _day(2), _day(3))
    now = read_days(spark, path, old.schema)
    assert sorted(tuple(r) for r in now.collect()) == [(1, _day(1)), (4, _day(4)), (20, _day(2))]
    assert all(os.path.exists(f.removeprefix("file://")) for f in files)
    assert "PartitionFilters: [" in plan_text(now) and "PartitionFilters: []" not in plan_text(now)


def test_each_day_comes_from_its_last_write():
    rng = random.Random(5)
    for _ in range(200):
        writes = []
        for number in range(rng.randint(1, 8)):
            first, last = sorted(rng.choices(range(1, 13), k=2))
            writes.append((number, f"w{number}", _day(first), _day(last)))
        expect = {day: name for _, name, first, last in writes for day in range(first.day, last.day + 1)}
        live = live_ranges(writes)
        got = [(day, name) for name, ranges in live.items() for a, b in ranges for day in range(a.day, b.day + 1)]
        assert len(got) == len(dict(got)) and dict(got) == expect
        assert sum(map(len, live.values())) < 2 * len(writes)


def test_merged_writes_are_read_from_one_folder(spark, tmp_path):
    path = str(tmp_path / "by-day")
    schema = spark.createDataFrame([], "n int, day date").schema
    assert read_days(spark, path, schema).count() == 0
    for n in range(1, 5):
        replace_days(spark.createDataFrame([(n, _day(n))], schema), path, _day(n), _day(n))
    replace_days(spark.createDataFrame([], schema), path, _day(2), _day(2))  # a day that lost its rows
    merge_writes(spark, path, schema)
    now = read_days(spark, path, schema)
    assert sorted(r.n for r in now.collect()) == [1, 3, 4]
    assert len({f.split("write=")[1].split("/")[0] for f in now.inputFiles()}) == 1


def test_failed_replacement_leaves_the_old_days(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "by-day")
    old = spark.createDataFrame([(1, _day(1)), (2, _day(2))], "n int, day date")
    replace_days(old, path)
    bad = old.withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("lost")).cast("int")).otherwise(F.lit(9)))
    with pytest.raises(PySparkException):
        replace_days(bad, path, _day(1), _day(2))

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(day_table, "hadoop_path", lambda s, p, real=day_table.hadoop_path: real(s, p) if p.endswith("_writes") else stop())
        with pytest.raises(RuntimeError):
            replace_days(old.withColumn("n", F.lit(7)), path, _day(1), _day(2))
    assert sorted(r.n for r in read_days(spark, path, old.schema).collect()) == [1, 2]


def test_saved_forecaster_predicts_as_in_the_fitting_session(spark, small_dir, tmp_path):
    wide = read_table(spark, small_dir, "wide_days")
    rows, vocabulary = training.pooled_features(wide, fit_on_train_only=True)
    rows = non_null_rows(rows, training.MODEL_FEATURES)
    model = fit_demand_model(rows.where("split = 'train'"), training.MODEL_FEATURES, "amount")
    scoring.save_forecaster(model, vocabulary, str(tmp_path / "model"))
    columns = ["store_id", "item", "day", "amount", "prediction"]
    expect = predict(model, rows.where("split = 'eval'"), training.MODEL_FEATURES).select(columns)
    got = scoring.score_with_saved(wide, str(tmp_path / "model"), training.CUTOFF).drop("features")
    assert got.count() > 0
    assert normalized_rows(got.collect()) == normalized_rows(expect.collect())


def test_per_series_output_has_few_files_and_existing_tables_stop_a_job(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 2).alias("store_id"), (F.col("id") % 4).alias("dish_id"), "id").repartition(16)
    paths = training.write_split(rows, rows, str(tmp_path / "split"), partition_by=("store_id", "dish_id"))
    assert len(spark.read.parquet(paths[0]).inputFiles()) <= 4 + 8  # series, and one more for each task's border
    assert spark.read.parquet(paths[1]).count() == 4000
    os.makedirs(tmp_path / "out" / "eval")
    with pytest.raises(FileExistsError):
        training.run_per_dish_job(spark, str(tmp_path / "none"), str(tmp_path / "out"))
    assert os.listdir(tmp_path / "out") == ["eval"]


DISH_LINES = ("file_name string, store_id bigint, exported_at timestamp_ntz, date_text string, day_weather string, "
              "night_weather string, day_temp string, night_temp string, wind string, is_workday string, is_holiday string, amount double")


def _line(store: int, dish: int, day: int, amount: float | None, exported: dt.datetime) -> tuple:
    """A made-up export line of August 2019."""
    return (f"dishes/store_id={store}/dish_{dish}.csv", store, exported, f"2019年8月{day}日", "晴", "晴", "3℃", "1℃", "<3级", "工作日", "否", amount)


def test_rows_sent_in_two_batches_count_once(spark, tmp_path):
    one, two = (dt.datetime(2019, 8, d, 3) for d in (2, 9))
    lines = [_line(1, 5, 1, 4.0, one), _line(1, 5, 1, 6.0, two), _line(1, 5, 2, 1.0, two)]
    rows = lambda own: valid_dish_rows(spark.createDataFrame(own, DISH_LINES))
    for name, batches in (("a", [lines[:2], lines[1:]]), ("b", [lines[1:], lines, lines[:1]])):
        for number, batch in enumerate(batches):
            merge_batch(spark, str(tmp_path / name), rows(batch), str(number))
        table = current_daily_table(spark, str(tmp_path / name))
        assert sorted((r["day"].day, r["amount"], r["versions"]) for r in table.collect()) == [(1, 6.0, 2), (2, 1.0, 1)]


def test_a_version_is_compared_with_the_one_before(spark, tmp_path):
    path, rows = str(tmp_path), lambda own: spark.createDataFrame(own, "k int, a double, b string")
    write_version(rows([(1, 1.0, "x"), (2, 2.0, None), (3, 3.0, "z"), (4, None, None)]), path)
    # 1 stays as it was, 2 differs, 3 goes, 5 is new; 4 is not touched.
    write_version(rows([(1, 1.0, "x"), (2, 2.0, "y"), (5, None, None)]), path, spark.createDataFrame([(k,) for k in (1, 2, 3, 5, 6)], "k int"))
    compared = read_compared(spark, path, ["k"], 1)
    assert normalized_rows(compared.drop("changed").collect()) == normalized_rows(read_version(spark, path, ["k"]).collect())
    assert {r["k"]: r["changed"] for r in compared.collect()} == {1: False, 2: True, 4: False, 5: True}
