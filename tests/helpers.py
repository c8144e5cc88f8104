"""Comparing a Spark result with the same result stated in plain SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("dish_days", "wide_days", "tickets", "menu", "stores", "cities", "dataset_specs", "lineitem", "part")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized_rows(cur.fetchall())


def assert_same(df, con, sql: str) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    cols, got = spark_rows(df)
    exp_cols, exp = sql_rows(con, sql)
    assert cols == exp_cols, f"columns {cols} != {exp_cols}"
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} rows"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i}: {a} != {b}"
    return len(got)


def plan_text(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
