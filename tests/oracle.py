"""Comparison of a Spark result with the same query run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("payments", "scored_feed", "label_updates", "analyst_tags", "feed_records",
          "cardholders", "cards", "merchants", "mcc_codes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "n", round(float(v), 6)))
        elif hasattr(v, "isoformat"):
            out.append((0, "t", _as_datetime(v).isoformat()))
        else:
            out.append((0, "s", str(v)))
    return tuple(out)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        a, b = _as_datetime(a), _as_datetime(b)
        return a == b
    return a == b


def _as_datetime(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    return dt.datetime(v.year, v.month, v.day)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences), else a short description of the first gap."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf), rows(duck_pdf)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
