"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishcast.functions.parsing import (
    day_list,
    decimal_list,
    id_list,
    ids_in_list,
    month0,
    parse_cn_date,
    parse_grouped_long,
    parse_signed_int,
    parse_ticket_time,
    split_pieces,
    trim_label,
    weekday0,
)
from dishcast.model.demand import compare_errors, mape_by
from dishcast.operators.encoding import (
    apply_series_vocabulary,
    apply_vocabulary,
    fit_vocabulary,
    update_vocabulary,
)
from dishcast.operators.history import next_day_features, sliding_totals, trailing_stats
from dishcast.operators.point_in_time import point_in_time_stats
from dishcast.operators.shaping import split_by_day, unpivot_pairs
from dishcast.operators.tickets import daily_units
from dishcast.operators.upsert import latest_daily_rows, merge_latest

D = dt.date


def _march(day: int) -> dt.date:
    return D(2021, 3, day)


# One series in March 2021: missing days, a repeated day, a null amount.
W1_ROWS = [(1, _march(1), 10.0), (1, _march(2), 20.0), (1, _march(3), 30.0), (1, _march(3), 5.0),
           (1, _march(5), None), (1, _march(9), 40.0), (1, _march(14), 50.0), (1, _march(16), 60.0)]


def _w1(spark):
    return spark.createDataFrame(W1_ROWS, "k int, day date, amount double")


def test_trailing_stats_frame_and_drops(spark):
    out = trailing_stats(_w1(spark), ["k"]).orderBy("day", "amount").collect()
    got = [(r.day.day, r.amount, r.sum_3d, r.mean_3d, r.sum_7d, r.mean_7d, r.sum_15d, r.mean_15d) for r in out]
    assert got == [
        (3, 5.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0),
        (3, 30.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0),
        (5, None, 65.0, 16.25, 65.0, 16.25, 65.0, 16.25),
        (9, 40.0, None, None, 65.0, 16.25, 65.0, 16.25),
        (16, 60.0, 50.0, 50.0, 90.0, 45.0, 155.0, pytest.approx(155 / 6)),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_trailing_stats_do_not_depend_on_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = sorted(tuple(r) for r in trailing_stats(_w1(spark), ["k"]).collect())
        slides = sorted(tuple(r) for r in sliding_totals(_w1(spark), ["k"]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(rows) == 5
    assert (1, 3, _march(12), _march(15), _march(16), 1, 50.0, 50.0) in slides


def test_trailing_stats_ignore_today_and_yesterday(spark):
    base = _w1(spark)
    changed = base.withColumn("amount", F.when(F.col("day") >= _march(15), F.lit(999.0)).otherwise(F.col("amount")))
    f1 = {r.day: r.sum_15d for r in trailing_stats(base, ["k"]).where(F.col("day") == _march(16)).collect()}
    f2 = {r.day: r.sum_15d for r in trailing_stats(changed, ["k"]).where(F.col("day") == _march(16)).collect()}
    assert f1 == f2


def test_trailing_stats_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        rows.append((rnd.randint(1, 3), D(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 40)),
                     None if rnd.random() < 0.1 else float(rnd.randint(0, 50))))
    out = trailing_stats(spark.createDataFrame(rows, "k int, day date, amount double"), ["k"]).collect()
    got = [(r.k, r.day, r.amount, r.sum_7d, r.mean_7d) for r in out]
    expect = []
    for k, day, amount in rows:
        in3 = [a for kk, d, a in rows if kk == k and day - dt.timedelta(days=4) <= d <= day - dt.timedelta(days=2)]
        if not in3:
            continue
        in7 = [a for kk, d, a in rows if kk == k and day - dt.timedelta(days=8) <= d <= day - dt.timedelta(days=2)
               and a is not None]
        expect.append((k, day, amount, sum(in7) if in7 else None, sum(in7) / len(in7) if in7 else None))
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def test_next_day_features_after_last_day(spark):
    out = next_day_features(_w1(spark), ["k"]).orderBy("day").collect()
    assert [r.day for r in out] == [_march(17), _march(18)]
    assert (out[0].sum_3d, out[1].sum_3d) == (50.0, 110.0)


def test_localized_dates(spark):
    # Made up for the test: valid, padded, impossible and deliberately malformed date texts.
    df = spark.createDataFrame([("2021年3月7日",), ("2021年03月07日",), ("2021年11月23日",), ("2021年2月30日",),
                                ("x",), ("２０２１年３月７日",), ("2021-03-07",), (" 2021年3月7日",), (None,)], "t string")
    got = [r.d for r in df.select(parse_cn_date("t").alias("d")).collect()]
    assert got == [_march(7), _march(7), D(2021, 11, 23), None, None, None, None, None, None]
    with pytest.raises(PySparkException):
        df.select(parse_cn_date("t", on_error="raise")).collect()


def test_units_and_grouped_amounts(spark):
    # Made up for the test: well-formed and deliberately malformed cells.
    temps = spark.createDataFrame([("-4℃",), ("4.5℃",), ("12°C",), ("12 ℃",), ("--",), ("99999999999℃",)], "t string")
    assert [r.v for r in temps.select(parse_signed_int("t").alias("v")).collect()] == [-4, None, None, None, None, None]
    amounts = spark.createDataFrame([("1,234",), ("1,2,34",), ("n/a",), ("",)], "t string")
    assert [r.v for r in amounts.select(parse_grouped_long("t").alias("v")).collect()] == [1234, 1234, None, None]


def test_calendar_zero_based(spark):
    r = spark.createDataFrame([(_march(7),)], "d date").select(month0("d").alias("m"), weekday0("d").alias("w")).first()
    assert (r.m, r.w) == (2, 0)


def test_split_pieces_drop_trailing_empties(spark):
    df = spark.createDataFrame([("a;;b;;",), (";a",), (";;",), (None,)], "t string")
    assert [r.p for r in df.select(split_pieces("t", ";").alias("p")).collect()] == [
        ["a", "", "b"], ["", "a"], [], None]


def test_packed_lists_without_lambdas(spark):
    texts = ["4;9;;", ";;", "", ";4", "4;;9", "4;99999999999999999999", "4\n", "12;x;7", None, "007;5"]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = df.select("s", id_list("s").alias("strict"), ids_in_list("s").alias("lenient")).collect()
    strict = {r.s: r.strict for r in got}
    lenient = {r.s: r.lenient for r in got}
    assert strict == {"4;9;;": [4, 9], ";;": [], "": [], ";4": None, "4;;9": None, "4;99999999999999999999": None,
                      "4\n": None, "12;x;7": None, None: None, "007;5": [7, 5]}
    assert lenient == {"4;9;;": [4, 9], ";;": [], "": [], ";4": [4], "4;;9": [4, 9], "4;99999999999999999999": [4],
                       "4\n": [], "12;x;7": [12, 7], None: None, "007;5": [7, 5]}
    prices = spark.createDataFrame([("2.5;3;;",), (";;",), ("2.5;;3",), ("1e2;.5;+1",), ("2.5\n",), (None,)], "p STRING")
    assert [r[0] for r in prices.select(decimal_list("p")).collect()] == [[2.5, 3.0], None, None, [100.0, 0.5, 1.0],
                                                                          None, None]
    assert "lambda" not in df.select(id_list("s"), ids_in_list("s"))._jdf.queryExecution().analyzed().toString()
    visits = spark.createDataFrame([("2019-07-01;2019-07-03;",), ("2019-02-30",), ("2019-7-01",), (";;",),
                                    ("2019-07-01;;2019-07-02",), (None,)], "v STRING")
    assert [r[0] for r in visits.select(day_list("v")).collect()] == [[D(2019, 7, 1), D(2019, 7, 3)], None, None, [],
                                                                      None, None]


def test_ticket_time_wall_clock(spark):
    df = spark.createDataFrame([("2021/03/07 18:30",), ("2021/02/30 10:00",), ("2021/3/07 18:30",)], "t string")
    assert [r.v for r in df.select(parse_ticket_time("t").alias("v")).collect()] == [
        dt.datetime(2021, 3, 7, 18, 30), None, None]


def test_trim_label_removes_ideographic_space(spark):
    df = spark.createDataFrame([("多云　",), (" 阴 ",), ("Rain",)], "t string")
    assert [r.v for r in df.select(trim_label("t").alias("v")).collect()] == ["多云", "阴", "Rain"]


def test_unpivot_keeps_null_pairs(spark):
    wide = spark.createDataFrame(
        [("d", "a", "1,200", "b", None, None, 3)],
        "date_text string, dish1 string, amount1 string, dish2 string, amount2 bigint, dish3 string, amount3 bigint")
    out = unpivot_pairs(wide, keep=("date_text",)).orderBy("slot").collect()
    assert [(r.slot, r.dish, r.amount) for r in out] == [(1, "a", 1200), (2, "b", None), (3, None, 3)]


def test_split_cutoff_goes_to_eval(spark):
    df = spark.createDataFrame([(D(2019, 7, 31),), (D(2019, 8, 1),), (None,)], "day date")
    train, evaluation = split_by_day(df, D(2019, 8, 1))
    assert [r.day for r in train.collect()] == [D(2019, 7, 31)]
    assert [r.day for r in evaluation.collect()] == [D(2019, 8, 1)]


def test_vocabulary_ties_by_code_points(spark):
    labels = ["z"] * 3 + ["b"] * 2 + ["a"] * 2 + ["雨", "阴"]
    df = spark.createDataFrame([(x, "w", "w", "w", "w") for x in labels],
                               "day_weather string, night_weather string, wind string, is_workday string, is_holiday string")
    vocab = fit_vocabulary(df).where("column_name = 'day_weather'")
    got = {r.label: r.label_index for r in vocab.collect()}
    assert got == {"z": 0, "a": 1, "b": 2, "阴": 3, "雨": 4}


def test_updated_vocabulary_equals_refit(spark):
    schema = "k INT, a STRING, b STRING"
    old = [(1, "x", "p"), (1, "x", None), (2, " y", "q"), (2, "z", "q"), (3, "z", "p")]
    removed = [(2, " y", "q"), (3, "z", "p")]
    added = [(4, "y\u3000", "r"), (4, "w", "r"), (5, "w", None), (5, "w", "r")]
    new = [r for r in old if r not in removed] + added
    cols = ["a", "b"]
    for keys in ((), ("k",)):
        vocab = fit_vocabulary(spark.createDataFrame(old, schema), cols, keys)
        got = update_vocabulary(vocab, spark.createDataFrame(added, schema), spark.createDataFrame(removed, schema),
                                cols, keys)
        want = fit_vocabulary(spark.createDataFrame(new, schema), cols, keys)
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_per_series_vocabulary_and_unseen_modes(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (2, "y"), (2, "y"), (2, "x")]
    df = spark.createDataFrame(rows, "s int, day_weather string")
    vocab = fit_vocabulary(df, ["day_weather"], keys=["s"])
    idx = apply_series_vocabulary(df, vocab, ["s"], ["day_weather"]).where("day_weather = 'x'").collect()
    assert {(r.s, r.day_weather_idx) for r in idx} == {(1, 0.0), (2, 1.0)}
    pooled = fit_vocabulary(df.where("s = 1"), ["day_weather"])
    new = spark.createDataFrame([(3, "x"), (3, "snow"), (3, None)], "s int, day_weather string")
    keep = apply_vocabulary(new, pooled, ["day_weather"], on_unseen="keep").orderBy("day_weather").collect()
    assert [r.day_weather_idx for r in keep] == [None, 2.0, 0.0]
    nulls = apply_vocabulary(new, pooled, ["day_weather"]).orderBy("day_weather").collect()
    assert [r.day_weather_idx for r in nulls] == [None, None, 0.0]
    assert apply_vocabulary(new, pooled, ["day_weather"], on_unseen="skip").count() == 2
    with pytest.raises(PySparkException):
        apply_vocabulary(new, pooled, ["day_weather"], on_unseen="error").collect()


def test_mape_example(spark):
    df = spark.createDataFrame([("a", 100.0, 110.0), ("a", 50.0, 40.0), ("a", 0.0, 5.0), ("a", None, 3.0)],
                               "g string, y double, p double")
    r = mape_by(df, ["g"], "y", "p").first()
    assert (r.rows_scored, r.rows_skipped, r.rows_unscored) == (2, 1, 1)
    assert r.mape == pytest.approx(0.15)


def test_compare_errors_scores_both_forecasts_on_the_same_rows(spark):
    rows = spark.createDataFrame(
        [(1, 100.0, 110.0, 120.0), (1, 50.0, 40.0, 50.0), (1, 0.0, 5.0, 1.0), (1, 20.0, 10.0, None),
         (2, None, 1.0, 1.0), (2, 0.0, 1.0, 1.0)],
        "s INT, amount DOUBLE, prediction DOUBLE, mean_7d DOUBLE")
    got = {r.s: r for r in compare_errors(rows, ["s"]).collect()}
    # Series 1: only the first two rows carry a label, both forecasts and a non-zero label.
    assert got[1].rows_scored == 2
    assert got[1].model_mape == pytest.approx((0.1 + 0.2) / 2)
    assert got[1].baseline_mape == pytest.approx((0.2 + 0.0) / 2)
    assert got[1].mape_gain == pytest.approx(0.1 - 0.15)
    assert got[2].rows_scored == 0 and got[2].model_mape is None and got[2].mape_gain is None


def test_latest_export_wins_and_merge_is_order_free(spark):
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("store_id", T.LongType()), ("dish_id", T.LongType()), ("day", T.DateType()),
        ("day_weather", T.StringType()), ("night_weather", T.StringType()), ("day_temp", T.StringType()),
        ("night_temp", T.StringType()), ("wind", T.StringType()), ("is_workday", T.StringType()),
        ("is_holiday", T.StringType()), ("amount", T.DoubleType()), ("exported_at", T.TimestampNTZType())]])
    t1, t2 = dt.datetime(2019, 1, 2, 3), dt.datetime(2019, 1, 9, 3)
    rows = [(1, 2, D(2019, 1, 1), "晴 ", "晴", "3℃", "1℃", "w", "工作日", "否", 10.0, t1),
            (1, 2, D(2019, 1, 1), "晴", "晴", "3℃", "1℃", "w", "工作日", "否", 12.0, t2),
            (1, 2, D(2019, 1, 1), "晴", "晴", "3℃", "1℃", "w", "工作日", "否", None, t2)]
    df = spark.createDataFrame(rows, schema)
    whole = latest_daily_rows(df).first()
    assert (whole.amount, whole.versions, whole.day_weather, whole.day_temp) == (12.0, 3, "晴", 3)
    a = latest_daily_rows(df.where(F.col("exported_at") == t2))
    b = latest_daily_rows(df.where(F.col("exported_at") == t1))
    merged = merge_latest(b, a).first()
    assert (merged.amount, merged.versions) == (12.0, 3)


def test_range_frames_equal_window_joins_for_any_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from dishcast.operators.history import attach_window_totals

    row = st.tuples(st.integers(1, 3), st.integers(0, 30),
                    st.one_of(st.none(), st.integers(0, 99).map(float)))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=60), st.integers(1, 6))
    def check(rows, parts):
        data = [(k, D(2021, 1, 1) + dt.timedelta(days=d), a) for k, d, a in rows]
        df = spark.createDataFrame(data, "k int, day date, amount double").repartition(parts)
        frames = trailing_stats(df, ["k"])
        joins = attach_window_totals(df, sliding_totals(df, ["k"]), ["k"]).select(*frames.columns)
        assert sorted(map(tuple, frames.collect()), key=repr) == sorted(map(tuple, joins.collect()), key=repr)

    check()


def test_one_series_vocabulary_equals_pooled(spark):
    rows = [(1, w) for w in ["晴", "晴", "雨", "阴", "阴", "晴 ", None, "雪"]]
    df = spark.createDataFrame(rows, "s int, day_weather string")
    per_series = fit_vocabulary(df, ["day_weather"], keys=["s"]).select("label", "label_count", "label_index")
    pooled = fit_vocabulary(df, ["day_weather"]).select("label", "label_count", "label_index")
    assert sorted(map(tuple, per_series.collect())) == sorted(map(tuple, pooled.collect()))
    assert {r.label: r.label_index for r in pooled.collect()} == {"晴": 0, "阴": 1, "雨": 2, "雪": 3}


def test_original_layouts(spark):
    from dishcast.operators.shaping import PER_DISH_LAYOUT, POOLED_LAYOUT

    assert len(PER_DISH_LAYOUT) == 16 and len(POOLED_LAYOUT) == 17
    assert PER_DISH_LAYOUT[-1] == "amount" and POOLED_LAYOUT[0] == "day"


def _aggregations(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [")


def test_window_totals_need_no_table_of_windows(spark):
    rows = spark.createDataFrame([(1, _march(1), 2), (1, _march(3), None), (1, _march(9), 5)], "k int, day date, amount bigint")
    out = sliding_totals(rows, ["k"], horizons=[3])
    assert _aggregations(out) == 1
    assert sorted((r["window_start"].isoformat()[5:], r["rows"], r["total"], r["mean"]) for r in out.collect()) == [
        ("02-27", 1, 2, 2.0), ("02-28", 1, 2, 2.0), ("03-01", 2, 2, 2.0), ("03-02", 1, None, None), ("03-03", 1, None, None),
        ("03-07", 1, 5, 5.0), ("03-08", 1, 5, 5.0), ("03-09", 1, 5, 5.0)]


def test_daily_units_count_receipts_without_grouping_by_receipt(spark):
    rows = [(1, 7, "2019/03/01 10:00", "5;6;5"), (1, 7, "2019/03/01 10:00", "5;6;5"), (2, 7, "2019/03/01 11:00", "5"), (3, 7, "2019/03/01 11:00", "x")]
    tickets = spark.createDataFrame(rows, "ticket_id bigint, store_id bigint, opened string, items string").withColumn(
        "exported_at", F.lit("2019-03-02").cast("timestamp_ntz"))
    out = daily_units(tickets)
    assert _aggregations(out) == 2
    assert sorted((r["dish_id"], r["units"], r["tickets"]) for r in out.collect()) == [(5, 3, 2), (6, 1, 1)]


def test_late_exports_are_added_without_another_grouping(spark):
    """Day 1 is corrected on day 4, so day 3 knows 2 and day 5 knows 8."""
    rows = [(1, 1, 2, 1), (1, 1, 8, 4), (1, 3, 1, 3), (1, 5, 1, 5)]
    table = spark.createDataFrame(
        [(k, _march(day), amount, dt.datetime(2021, 3, at, 12)) for k, day, amount, at in rows],
        "k int, day date, amount bigint, exported_at timestamp_ntz")
    out = point_in_time_stats(table, ["k"], horizons=[3])
    assert _aggregations(out) == 1
    assert sorted((r["day"].day, r["amount"], r["sum_3d"]) for r in out.collect()) == [(3, 1.0, 2.0), (5, 1.0, 9.0)]
    future = point_in_time_stats(table, ["k"], horizons=[3], future_days=True).collect()
    assert sorted((r["day"].day, r["amount"], r["sum_3d"]) for r in future) == [
        (3, 1.0, 2.0), (4, None, 2.0), (5, 1.0, 9.0), (6, None, 1.0), (7, None, 2.0), (8, None, 1.0), (9, None, 1.0)]
