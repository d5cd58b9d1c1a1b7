"""Test helpers: locate the test tables, run reference SQL in DuckDB, compare frames."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["surge_log", "counter_members", "task_messages", "active_members", "envelopes",
               "snapshots", "series_list", "forecast_requests", "training_ledger",
               "service_catalog", "activity_updates", "snapshot_writes", "stored_forecasts",
               "saved_models"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _isnull(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    return isinstance(x, (float, np.floating)) and math.isnan(x)


def _cell_equal(a, b, tol, nan_is_null=True):
    if _isnull(a) or _isnull(b):
        return _isnull(a) and _isnull(b)
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_cell_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key, tol=1e-9):
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key:
        actual = actual.sort_values(list(key), kind="stable").reset_index(drop=True)
        expected = expected.sort_values(list(key), kind="stable").reset_index(drop=True)
    bad = []
    for c in actual.columns:
        for i, (a, b) in enumerate(zip(actual[c].tolist(), expected[c].tolist())):
            if not _cell_equal(a, b, tol):
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]


def compare_sql(df, tables_dir, sql, key, tol=1e-9):
    assert_same(df.toPandas(), duck(tables_dir, sql), key, tol)
