"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = ["ppd_transactions", "ppd_update_lines", "hpi_payloads", "lookup_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        if hasattr(v, "tolist") and not isinstance(v, (int, float)):
            v = v.tolist()
            if isinstance(v, (list, tuple)):
                return tuple(_norm(x, places) for x in v)
            if isinstance(v, bool):
                return v
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places)
    if hasattr(v, "isoformat"):
        text = str(v.to_pydatetime()) if isinstance(v, pd.Timestamp) else str(v)
        text = text[:19]
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], places: int) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x, places) for x in rec)] += 1
    return out


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same_rows(sdf, sql: str, data_dir: str, places: int = 6) -> None:
    """The Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    left = spark_rows(sdf)
    right = duckdb_rows(sql, data_dir)
    right.columns = [c.lower() for c in right.columns]
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = rows_of(left, cols, places), rows_of(right, cols, places)
    only_left = a - b
    only_right = b - a
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} only in DuckDB, e.g. {list(only_right)[:3]}"
    )
