"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime, time
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("bronze_landed", "score_records", "model_runs", "source_rows", "topic_records", "training_scores")


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-12:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:  # pandas shows dates as midnights
        return datetime.combine(v, time())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "__iter__") and not isinstance(v, str)):
        return tuple(_norm(x) for x in v)
    return v


def _missing_to_none(x):
    if x is None or isinstance(x, (str, bytes, bytearray, memoryview, list, tuple, dict)):
        return x
    if hasattr(x, "__len__"):
        return x
    try:
        # pandas shows SQL nulls of numeric columns as NaN on both sides.
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_missing_to_none(x)) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(spark_df, tables: str, sql: str, skip: tuple[str, ...] = ()) -> int:
    """Multiset equality of rows (floats to 9 significant digits); returns the row count."""
    expected = duck(tables, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = [c for c in actual.columns if c not in skip]
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"row differs:\n spark {x}\n duck  {y}"
    return len(a)
