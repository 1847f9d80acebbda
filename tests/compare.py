"""Comparing a Spark result with a DuckDB result, ignoring row order."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

MARKET_TABLES = ("sced_dispatch", "dam_awards", "rt_prices", "dam_prices", "as_prices", "meter_readings",
                 "battery_specs", "point_overrides", "report_lines")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders (required)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in MARKET_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols):
    rows = [tuple(_norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, label: str = ""):
    """Fails unless both hold the same rows (floats to about 1e-6) with the Spark columns."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"{label}: the SQL lacks columns {missing}"
    left = _rows(spark_df.toPandas(), cols)
    right = _rows(duck_df, cols)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from the SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs\n spark: {a}\n   ref: {b}")
