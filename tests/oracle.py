"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')")
    return con


def norm(v):
    """A hashable, order-comparable form; floats rounded to 9 significant digits."""
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", float(f"{float(v):.12g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("s",) + tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return ("s",) + tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(norm(x) for x in v)
    return ("v", str(v))


def spark_rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(df, con, sql: str) -> str | None:
    """None when equal as multisets, else a short description."""
    got, want = spark_rows(df), duck_rows(con, sql)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:3]
    only_want = [r for r in want if r not in gs][:3]
    return f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; only expected: {only_want}"
