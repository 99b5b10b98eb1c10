"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketlens.session import build_session

TABLES = ["daily_bars", "close_deltas", "statement_payloads", "news_articles", "social_posts", "post_comments",
          "sentiment_lexicon", "index_pages", "chain_blocks", "trade_ticks"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="marketlens-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and s.dropna().map(lambda v: isinstance(v, datetime.date)).all():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7) -> None:
    """Equal as multisets of rows: same columns, floats to ``rtol``."""
    got, want = _normalise(got), _normalise(want)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])]
    keys = [c for c in got.columns if c not in floats]

    def ordered(df):
        tmp = df.copy()
        for c in floats:
            tmp[c] = pd.to_numeric(tmp[c], errors="coerce")
            tmp["_r_" + c] = tmp[c].round(4)
        tmp = tmp.astype({k: str for k in keys})
        return tmp.sort_values(keys + ["_r_" + c for c in floats], na_position="last").reset_index(drop=True)

    a, b = ordered(got), ordered(want)
    for c in keys:
        assert (a[c].values == b[c].values).all(), c
    for c in floats:
        x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
        ok = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=rtol, atol=1e-9)
        assert ok.all(), (c, x[~ok][:3], y[~ok][:3])


def finite(values) -> bool:
    return all(math.isfinite(v) for v in values)
