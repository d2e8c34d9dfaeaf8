"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("readings", "silver_traffic", "landing_files", "events")


def duck(data_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat() if (v.hour, v.minute, v.second, v.microsecond, v.nanosecond) != (0, 0, 0, 0, 0) \
            else v.date().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (pd.Timestamp,)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def same(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None,
         rel: float = 1e-9) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    columns = columns or list(spark_pdf.columns)
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a, b = rows_of(spark_pdf, columns), rows_of(duck_pdf, columns)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same(p, q, rel) for p, q in zip(x, y)):
            return f"first differing row:\n spark {x}\n duck  {y}"
    return None
