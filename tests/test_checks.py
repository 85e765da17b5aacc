"""Jobs without a fixed SQL statement: brute-force versions, error bounds, laws, accuracy."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tickflow.plans import analytics as A
from tickflow.plans import ml
from tickflow.plans.base import load

FIGURE_NAMES = ["priceUsd", "marketCapUsd", "volumeUsd24Hr", "changePercent24Hr", "vwap24Hr", "supply", "maxSupply"]
RANK_RE = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*")
FIG_RE = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*")
TIME_RE = re.compile(r"\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?\s*")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _reason(value: str | None) -> str | None:
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not_json"
    sym = _text(obj.get("symbol"))
    if not sym:
        return "no_symbol"
    ts = _text(obj.get("timestamp"))
    if ts is None or not TIME_RE.fullmatch(ts) or pd.isna(pd.to_datetime(ts.strip(), errors="coerce")):
        return "bad_time"
    rank = _text(obj.get("rank"))
    if rank is not None and (not RANK_RE.fullmatch(rank) or abs(int(float(rank.strip() or 0))) >= 2**31):
        return "bad_rank"
    for name in FIGURE_NAMES:
        fig = _text(obj.get(name))
        if fig is not None and not FIG_RE.fullmatch(fig):
            return "bad_figure"
    return None


def _position_ok(values, got, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(tolerance * n))
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - exact) <= slack for p in positions)


def test_price_quantiles_within_bounds(spark):
    folder = tables("sf0.01")
    got = A.approx_price_quantiles_daily(spark, folder).toPandas()
    t = A.ticks(spark, folder).where(A.usable()).select("symbol", F.to_date("tick_time").alias("day"), "priceUsd").toPandas()
    groups = {k: g.priceUsd.tolist() for k, g in t.groupby(["symbol", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples(index=False):
        values = groups[(r.symbol, r.day)]
        assert r.n == len(values)
        assert _position_ok(values, r.p50, 0.5) and _position_ok(values, r.p95, 0.95)


def test_delay_quantiles_within_bounds(spark):
    folder = tables("sf0.01")
    got = A.ingest_delay_quantiles(spark, folder).toPandas()
    t = A.ticks(spark, folder).select(
        "partition", ((F.unix_micros("log_time") - F.unix_micros("tick_time")) / 1e6).alias("d")
    ).toPandas()
    for r in got.itertuples(index=False):
        values = t[t.partition == r.partition].d.tolist()
        assert r.n == len(values)
        assert _position_ok(values, r.p50, 0.5) and _position_ok(values, r.p99, 0.99)


def test_heavy_hitters_cover_big_keys(spark):
    folder = tables("sf0.01")
    got = A.heavy_hitter_keys(spark, folder).toPandas()
    m = load(spark, folder, "topic_messages").dropDuplicates(["topic", "partition", "offset"]).where(F.col("key").isNotNull())
    counts = m.groupBy(F.col("key").cast("string").alias("key")).count().toPandas()
    total = counts["count"].sum()
    big = set(counts[counts["count"] >= 0.05 * total].key)
    assert big <= set(got.key)
    joined = got.merge(counts, on="key")
    assert ((joined.messages >= joined["count"]) & (joined.messages <= joined["count"] + 0.01 * total)).all()


def test_sample_laws(spark):
    folder = tables("odd")
    first = A.tick_sample_per_symbol(spark, folder, k=5, seed=11).toPandas()
    again = A.tick_sample_per_symbol(spark, folder, k=5, seed=11).toPandas()
    t = A.ticks(spark, folder).select("symbol", "tick_time", "priceUsd", "partition", "offset").toPandas()
    sizes = t.groupby("symbol").size().clip(upper=5)
    assert first.groupby("symbol").size().sort_index().tolist() == sizes.sort_index().tolist()
    assert not first.duplicated(["symbol", "tick_time"]).any()
    assert len(first.merge(t, on=["symbol", "tick_time", "partition", "offset"])) == len(first)
    key = ["symbol", "tick_time"]
    assert first.sort_values(key)[key].values.tolist() == again.sort_values(key)[key].values.tolist()


def test_ewma_matches_recursion(spark):
    folder = tables("odd")
    r = A.price_returns(spark, folder).toPandas().sort_values(["symbol", "tick_time"])
    got = A.ewma_volatility(spark, folder).toPandas()
    want = []
    for s, g in r.groupby("symbol"):
        v = None
        for t, x in zip(g.tick_time, g.log_return):
            v = x * x if v is None else 0.94 * v + 0.06 * x * x
            want.append((s, t, math.sqrt(v)))
    merged = pd.DataFrame(want, columns=["symbol", "tick_time", "want"]).merge(got, on=["symbol", "tick_time"], how="outer")
    assert len(merged) == len(want) == len(got)
    assert (abs(merged.want - merged.ewma_vol) <= 1e-12 + 1e-9 * merged.want).all()


def test_principal_components_match_numpy(spark):
    folder = tables("sf0.01")
    got = A.return_principal_components(spark, folder).toPandas()
    t = A.ticks(spark, folder)
    names = A.most_traded(t, 10)
    wide = A.hourly_returns(t, names).toPandas().pivot(index="hour", columns="symbol", values="r")[names].dropna()
    if len(wide) < len(names) + 1:
        assert got.empty
        return
    eig = sorted(np.linalg.eigvalsh(np.cov(wide.values.T)), reverse=True)
    trace = sum(eig)
    assert got.component.tolist() == [1, 2, 3]
    for (i, row), e in zip(got.iterrows(), eig[:3]):
        assert abs(row.eigenvalue - e) <= 1e-9 * max(abs(e), 1e-12)
        assert abs(row.share - e / trace) <= 1e-9


def _auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_spike_classifier_held_out_auc(spark):
    folder = tables("sf0.1")
    scores = ml.spike_classifier(spark, folder).toPandas()
    labels = load(spark, folder, "tick_reviews").select("review_id", (F.col("verdict") == "spike").cast("int").alias("y")).toPandas()
    merged = scores.merge(labels, on="review_id")
    assert (merged.review_id % 5 == 0).all() and len(merged) == (labels.review_id % 5 == 0).sum()
    assert merged.score.between(0, 1).all()
    assert _auc(merged.y.tolist(), merged.score.tolist()) >= 0.75


def test_other_models_shapes(spark):
    folder = tables("sf0.01")
    clusters = ml.asset_return_clustering(spark, folder).toPandas()
    assert clusters.cluster.between(0, 3).all() and not clusters.symbol.duplicated().any()
    assert set(clusters.symbol) == {r.symbol for r in A.price_returns(spark, folder).where("log_return IS NOT NULL").select("symbol").distinct().collect()}
    direction = ml.price_direction_classifier(spark, folder).toPandas()
    assert direction.prob_up.between(0, 1).all()
    assert direction[direction.hour == direction.hour.max()].actual_up.isna().all()  # the newest hour is predicted too
    forecast = ml.price_forecast_regression(spark, folder).toPandas()
    assert (forecast.forecast_close > 0).all()
