"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from riskloom.session import WORKSPACE_CONF, local_session
from riskloom.sources.tables import LOAN_TABLES


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="riskloom-tests")
    scratch = tempfile.mkdtemp(prefix="riskloom-tests-")
    session.conf.set(WORKSPACE_CONF, scratch)
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for name in LOAN_TABLES:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(got, want, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Compare two pandas frames as multisets of rows (column order from ``want``)."""
    import numpy as np
    import pandas as pd

    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    got = got[cols]
    assert len(got) == len(want), (len(got), len(want))

    def normal(df):
        out = df.copy()
        for c in cols:
            if out[c].dtype == object:
                out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        return out.sort_values(cols, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)

    a, b = normal(got), normal(want)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xv, yv, rtol=rtol, atol=atol) | (np.isnan(xv) & np.isnan(yv))
            assert same.all(), f"{c}: {xv[~same][:5]} vs {yv[~same][:5]}"
        else:
            assert list(x) == list(y), f"{c} differs"
