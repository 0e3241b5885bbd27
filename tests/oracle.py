"""Compare a Spark DataFrame with a DuckDB answer over the same parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["light_commands", "light_messages", "saved_light_state", "counter_ticks", "text_lines"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    import datetime

    res = []
    for r in sdf.select(*columns).collect():
        t = []
        for x in r:
            if isinstance(x, datetime.datetime) and x.tzinfo is not None:
                x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            if isinstance(x, datetime.date):
                x = pd.Timestamp(x)
            t.append(_norm(x))
        res.append(tuple(t))
    return sorted(res, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def assert_same(sdf, root: str, sql: str, columns: list[str] | None = None):
    expected = duck(root, sql)
    cols = columns or list(expected.columns)
    got = spark_rows(sdf, cols)
    want = rows(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
