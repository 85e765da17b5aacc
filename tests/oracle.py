"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["assets", "snapshots", "topic_messages", "tick_reviews", "lake_ticks", "stored_points", "stream_commits", "serving_documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _plain(v):
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    a_missing = a is None or a is pd.NaT or a is pd.NA or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or b is pd.NaT or b is pd.NA or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (float, int)) and isinstance(b, (float, int)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(abs(fa), abs(fb)) or abs(fa - fb) < 1e-12
    return a == b


def assert_frames_match(spark_df: pd.DataFrame, duck_df: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Equal as multisets of rows (sorted by ``key`` or all columns), floats within ``rel``."""
    got, want = _normal(spark_df), _normal(duck_df)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    order = key or list(got.columns)
    sortable = [c for c in order if not got[c].map(lambda v: isinstance(v, (list, dict))).any()]
    got = got.sort_values(sortable, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(sortable, na_position="first", kind="mergesort").reset_index(drop=True)
    for i in range(len(got)):
        for c in got.columns:
            a, b = got.at[i, c], want.at[i, c]
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{got.iloc[i].to_dict()}\n{want.iloc[i].to_dict()}"


def check(spark_result, folder: str, sql: str, key: list[str] | None = None, rel: float = 1e-9) -> None:
    got = spark_result.toPandas()
    want = duck(folder).execute(sql).df()
    want.columns = list(got.columns)
    assert_frames_match(got, want, key, rel)
