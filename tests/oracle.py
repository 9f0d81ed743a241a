"""Comparing a Spark result with the same report stated in DuckDB SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("post_log", "legacy_feed", "post_labels", "sentiment_lexicon", "sentiment_modifiers", "post_replies", "stream_progress")


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), 9)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, base: str, sql: str) -> int:
    """Assert a Spark DataFrame equals the DuckDB result, ignoring row order.

    Returns the number of rows compared.
    """
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = duck(base, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = normalise(s_rows), normalise(d_rows)
    if s != d:
        only_s = [r for r in s if r not in set(d)][:5]
        only_d = [r for r in d if r not in set(s)][:5]
        raise AssertionError(f"{len(s)} spark rows vs {len(d)} duckdb rows; "
                             f"only spark: {only_s}; only duckdb: {only_d}")
    return len(s)
