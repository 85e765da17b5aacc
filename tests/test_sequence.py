"""Sequence operators against plain per-key computations on built rows.

The rows put most of the data on one hot key spread over many buckets, with
empty buckets, NULL values and keys that have a single row.
"""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickflow.operators.sequence import fill_forward, previous_values, rows_window, running_sum, sequence_index, time_window


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        # One hot key with a third of the rows; buckets 0..99 with gaps.
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        t = rnd.choice([b for b in range(100) if b % 7 != 3]) * 1000 + rnd.randint(0, 999)
        v = None if rnd.random() < 0.1 else rnd.uniform(-5, 5)
        data.append((key, t, v))
    data.append(("single", 5, 1.0))
    df = spark.createDataFrame(data, "key string, t long, v double").dropDuplicates(["key", "t"])
    return df, df.toPandas().sort_values(["key", "t"]).reset_index(drop=True)


def bucket():
    return F.floor(F.col("t") / 1000)


def test_previous_values(rows):
    df, pdf = rows
    got = previous_values(df, ["key"], ["t"], ["t", "v"], bucket()).toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    want = pdf.assign(prev_t=pdf.groupby("key").t.shift(1), prev_v=pdf.groupby("key").v.shift(1))
    assert got.prev_t.fillna(-1).astype(int).tolist() == want.prev_t.fillna(-1).astype(int).tolist()
    assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(got.prev_v.fillna(math.nan), want.prev_v.fillna(math.nan)))


def test_running_sum_and_index(rows):
    df, pdf = rows
    got = sequence_index(running_sum(df, ["key"], ["t"], F.coalesce("v", F.lit(0.0)), bucket(), "s"), ["key"], ["t"], bucket())
    got = got.toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    want_s = pdf.assign(v0=pdf.v.fillna(0.0)).groupby("key").v0.cumsum()
    want_n = pdf.groupby("key").cumcount()
    assert max(abs(a - b) for a, b in zip(got.s, want_s)) < 1e-9
    assert got.seq.tolist() == want_n.tolist()


def test_rows_window_with_small_chunks(rows):
    df, pdf = rows
    indexed = sequence_index(df, ["key"], ["t"], bucket())
    got = rows_window(
        indexed, ["key"], "seq", 4, {"m": lambda w: F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(-4, 0))}, chunk=16
    ).toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    want = pdf.assign(v0=pdf.v.fillna(0.0)).groupby("key").v0.transform(lambda s: s.rolling(5, min_periods=1).sum())
    assert max(abs(a - b) for a, b in zip(got.m, want)) < 1e-9


def test_time_window(rows):
    df, pdf = rows
    spark_df = df.withColumn("ts", F.timestamp_seconds(F.col("t")))
    got = time_window(
        spark_df, ["key"], "ts", 1500, {"n": lambda w: F.count("v").over(w), "s": lambda w: F.sum("v").over(w)}
    ).toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    n, s = [], []
    for key, g in pdf.groupby("key", sort=True):
        ts, vs = g.t.tolist(), g.v.tolist()
        for i, t in enumerate(ts):
            inside = [vs[j] for j in range(len(ts)) if t - 1500 < ts[j] <= t and vs[j] == vs[j] and vs[j] is not None]
            n.append(len(inside))
            s.append(sum(inside) if inside else None)
    assert got.n.tolist() == n
    assert all((b is None and (a is None or math.isnan(a))) or abs(a - b) < 1e-9 for a, b in zip(got.s, s))


def test_fill_forward(rows):
    df, pdf = rows
    got = fill_forward(df, ["key"], ["t"], ["v"], bucket()).toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    want = pdf.groupby("key").v.ffill()
    assert all((pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(got.v, want))


def test_plan_splits_hot_key(rows):
    """The window runs per (key, piece): a plain per-key window would put the hot key in one task."""
    df, _ = rows
    plan = previous_values(df, ["key"], ["t"], ["v"], bucket())._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan
    assert plan.count("Window") >= 2


def test_previous_values_with_positions(rows):
    df, pdf = rows
    got = previous_values(df, ["key"], ["t"], ["v"], bucket(), index="n").toPandas().sort_values(["key", "t"]).reset_index(drop=True)
    assert got.n.tolist() == pdf.groupby("key").cumcount().tolist()
