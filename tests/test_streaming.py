"""Streaming jobs on small landing folders built here, stopped and restarted between batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dishcast.operators.history import trailing_stats
from dishcast.operators.cleaning import valid_dish_rows
from dishcast.streaming.batch_sums import add_sums, read_sums
from dishcast.streaming.daily_stream import (
    current_lagged_features,
    daily_units_view,
    ingest_daily_files,
    read_ingested,
    stream_lagged_features,
    stream_ticket_units,
)
from helpers import normalized_rows

DISH_SCHEMA = ("file_name string, store_id bigint, exported_at timestamp_ntz, date_text string, "
               "day_weather string, night_weather string, day_temp string, night_temp string, wind string, "
               "is_workday string, is_holiday string, amount double")
TICKET_SCHEMA = ("ticket_id bigint, store_id bigint, covers int, discount float, total double, channel string, "
                 "opened string, items string, prices string, tags string, visits string, exported_at timestamp_ntz")


def _dish_row(dish, day, amount, exported):
    return (f"dishes/store_id=1/dish_{dish}.csv", 1, exported, f"{day.year}年{day.month}月{day.day}日",
            "晴", "晴", "3℃", "1℃", "<3级", "工作日", "否", amount)


def _batches():
    """Daily rows in three landing batches; the third holds a row 20 days late and a repeat."""
    start = dt.date(2021, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range(40)]
    on_time = [_dish_row(7, d, float(i % 9), dt.datetime.combine(d + dt.timedelta(days=1), dt.time(3)))
               for i, d in enumerate(days) if i != 10]
    late = _dish_row(7, days[10], 50.0, dt.datetime(2021, 4, 1, 3))
    header = ("dishes/store_id=1/dish_7.csv", 1, dt.datetime(2021, 3, 2, 3), "date", "dayWeather", "nightWeather",
              "dayTemp", "nightTemp", "wind", "isWorkday", "isHoliday", None)
    return [on_time[:15] + [header], on_time[15:], [late, on_time[20]]]


def _land(spark, landing, i, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, f"batch={i:03d}"))


def test_feature_stream_equals_batch_after_restarts(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "features", "checkpoint"))
    schema = spark.createDataFrame([], DISH_SCHEMA).schema
    seen = []
    for i, rows in enumerate(_batches()):
        _land(spark, landing, i, rows, DISH_SCHEMA)
        seen += rows
        stream_lagged_features(spark, os.path.join(landing, "*"), schema, out, ckpt)
    stream_lagged_features(spark, os.path.join(landing, "*"), schema, out, ckpt)
    got = current_lagged_features(spark, out)
    valid = valid_dish_rows(spark.createDataFrame(seen, DISH_SCHEMA)).select("store_id", "dish_id", "day", "amount")
    expect = trailing_stats(valid, ["store_id", "dish_id"])
    assert normalized_rows(got.collect()) == normalized_rows(expect.collect())
    frames = spark.read.parquet(os.path.join(out, "frames", "batches"))
    assert frames.count() == frames.select("batch_id", "store_id", "dish_id", "feature_day").distinct().count()
    late_day = dt.date(2021, 3, 13)
    affected = got.where(F.col("day") == late_day + dt.timedelta(days=2)).first()
    assert affected.sum_3d is not None


def test_ingest_is_exactly_once_with_quarantine(spark, tmp_path):
    landing, out, bad, ckpt = (str(tmp_path / n) for n in ("landing", "daily", "bad", "checkpoint"))
    schema = spark.createDataFrame([], DISH_SCHEMA).schema
    total = []
    for i, rows in enumerate(_batches()):
        _land(spark, landing, i, rows, DISH_SCHEMA)
        total += rows
        ingest_daily_files(spark, os.path.join(landing, "*"), schema, out, bad, ckpt)
        ingest_daily_files(spark, os.path.join(landing, "*"), schema, out, bad, ckpt)
    assert read_ingested(spark, out).count() == len(total) - 1
    rejected = read_ingested(spark, bad).collect()
    assert [r.reason for r in rejected] == ["header"]


def test_ticket_stream_deduplicates_and_drops_late_receipts(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "units", "checkpoint"))
    schema = spark.createDataFrame([], TICKET_SCHEMA).schema

    def ticket(tid, opened, items, exported):
        return (tid, 1, 2, 0.0, 10.0, "web", opened, items, "1;1", None, None, exported)

    # Made up for the test: receipt 1 delivered twice, receipt 2 exported too late,
    # receipt 3 with a junk item piece, receipt 4 on time with a repeated dish.
    first = [ticket(1, "2021/03/07 18:30", "5;6", dt.datetime(2021, 3, 8, 3)),
             ticket(4, "2021/03/08 12:00", "5;5;;", dt.datetime(2021, 3, 9, 3))]
    second = [ticket(1, "2021/03/07 18:30", "5;6", dt.datetime(2021, 3, 9, 4)),
              ticket(2, "2021/03/07 11:00", "5", dt.datetime(2021, 3, 10, 0)),
              ticket(3, "2021/03/09 11:00", "5;x", dt.datetime(2021, 3, 10, 2))]
    for i, rows in enumerate((first, second)):
        _land(spark, landing, i, rows, TICKET_SCHEMA)
        stream_ticket_units(spark, os.path.join(landing, "*"), schema, out, ckpt)
    got = sorted((r.dish_id, r.day, r.units) for r in daily_units_view(spark, out).collect())
    assert got == [(5, dt.date(2021, 3, 7), 1), (5, dt.date(2021, 3, 8), 2), (6, dt.date(2021, 3, 7), 1)]


def test_sums_of_many_batches_are_folded_and_survive_replays(spark, tmp_path):
    path, total = str(tmp_path / "sums"), {}
    for batch_id in range(7):
        rows = [(k, batch_id + k) for k in range(batch_id % 3 + 1)]
        for key, n in rows:
            total[key] = total.get(key, 0) + n
        for _ in range(1 + (batch_id in (2, 4))):  # batches 2, which folds, and 4 are replayed
            add_sums(spark.createDataFrame(rows, "key int, n int"), path, batch_id, ["key"], fold_every=3)
    now = read_sums(spark, path, ["key"])
    assert {r.key: r.n for r in now.collect()} == total
    folders = {f.split("/sums/")[1].rsplit("/", 1)[0] for f in now.inputFiles()}
    assert folders == {"folds/batch_id=5", "batches/batch_id=6"}


def test_a_far_day_and_another_time_zone_lose_no_rows(spark, tmp_path):
    """The first batch holds a day years ahead; later runs use another session time zone."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "features", "checkpoint"))
    tickets, units, own = (str(tmp_path / n) for n in ("tickets", "units", "own"))
    far = _dish_row(7, dt.date(2031, 1, 1), 1.0, dt.datetime(2021, 3, 1, 3))
    receipts = [(k, 1, 2, 0.0, 1.0, "web", opened, "5", "1", None, None, exported) for k, opened, exported in [
        (1, "2031/01/01 10:00", dt.datetime(2021, 3, 1, 3)), (2, "2021/03/07 18:30", dt.datetime(2021, 3, 8, 3)),
        (3, "2021/03/08 18:30", dt.datetime(2021, 3, 9, 3))]]  # made up for the test
    schemas = [spark.createDataFrame([], s).schema for s in (DISH_SCHEMA, TICKET_SCHEMA)]
    seen, zone = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, rows in enumerate([[far], *_batches()[:2]]):
            _land(spark, landing, i, rows, DISH_SCHEMA)
            _land(spark, tickets, i, receipts[i : i + 1], TICKET_SCHEMA)
            seen += rows
            spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai" if i else "UTC")
            stream_lagged_features(spark, os.path.join(landing, "*"), schemas[0], out, ckpt)
            stream_ticket_units(spark, os.path.join(tickets, "*"), schemas[1], units, own)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    valid = valid_dish_rows(spark.createDataFrame(seen, DISH_SCHEMA)).select("store_id", "dish_id", "day", "amount")
    expect = trailing_stats(valid, ["store_id", "dish_id"])
    assert normalized_rows(current_lagged_features(spark, out).collect()) == normalized_rows(expect.collect())
    assert daily_units_view(spark, units).count() == 3
