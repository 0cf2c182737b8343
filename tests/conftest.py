import datetime
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from crashlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
INPUT_TABLES = ["crash_reports", "station_readings", "day_conditions", "districts",
                "borough_shapes", "vehicle_codes", "factor_codes"]


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="crashlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT or v is pd.NA


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]").astype(object)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if _missing(v) else
                           (pd.Timestamp(v) if isinstance(v, (datetime.date, datetime.datetime)) else _plain(v)))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-9):
    """Order-insensitive comparison with float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _norm(actual), _norm(expected)
    keys = list(keys or a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), e[~ok].head())
        else:
            xs = [None if _missing(v) else v for v in x.tolist()]
            ys = [None if _missing(v) else v for v in y.tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, (c, [(xs[i], ys[i]) for i in bad[:5]])


def check_against_sql(spark_df, con, sql: str, keys=None, rtol=1e-9, atol=1e-9):
    actual = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert_same(actual, expected, keys, rtol, atol)
    return actual
