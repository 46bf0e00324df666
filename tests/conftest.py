"""Shared fixtures: a local Spark session and DuckDB views over the published tables.

The folder holding the table sets (sf0.001, sf0.01, sf0.1, odd) comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from gridcraft.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="gridcraft-tests",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="gridcraft-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``name`` registered as a view."""
    if name not in _DUCK:
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for path in glob.glob(os.path.join(data_dir(name), "*.parquet")):
            table = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        _DUCK[name] = con
    return _DUCK[name]


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7) -> None:
    """Equal as multisets of rows (order ignored), numbers within ``rtol``."""
    got = _normalize(got)
    expected = _normalize(expected)[list(got.columns)]
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    expected = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=rtol, atol=1e-9)
