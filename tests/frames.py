"""Helpers to compare result frames from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck_run(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v) + 1e-9, 4)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Normalised, sorted rows of ``columns`` (floats rounded, times as UTC text)."""
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    """Collect a Spark frame as pandas with timestamps as UTC-aware values."""
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns)


def operators_above(df, name: str) -> str:
    """The part of a frame's physical plan that works on what its last operator of this name gives."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert name in plan
    return plan.split(name)[0]
