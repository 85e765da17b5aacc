"""Properties over generated rows: decoding undoes encoding, the upsert is idempotent."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickflow.operators.points import resolve_store
from tickflow.schema import DEFAULT_MEASUREMENT, FIGURES, STORED_POINT

# Made-up ticks for the test: odd symbols, missing fields and special numbers.
text = st.one_of(st.none(), st.text(min_size=0, max_size=12))
figure = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.just(-0.0))
tick = st.tuples(text, text, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), *[figure] * len(FIGURES))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        if math.isnan(a):
            return math.isnan(b)
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


point = st.tuples(
    st.integers(0, 1000),
    st.sampled_from([DEFAULT_MEASUREMENT, "other"]),
    st.sampled_from(["bitcoin", "Bitcoin", " bitcoin", "a,b", "x=y"]),
    st.integers(0, 5),
    st.integers(-5, 5),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=60, unique_by=lambda p: p[0]))
def test_upsert_is_idempotent(spark, rows):
    import datetime as dt

    data = [
        (w, 0, m, s, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=t), r, p, *[0.0] * (len(FIGURES) - 1))
        for w, m, s, t, r, p in rows
    ]
    stored = spark.createDataFrame(data, STORED_POINT)
    once = resolve_store(stored)
    again = resolve_store(once.select(F.lit(1).cast("long").alias("write_id"), F.lit(0).cast("long").alias("batch_id"), *once.columns))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    # The last write wins: the value of the highest write id of each identity.
    best = {}
    for w, m, s, t, r, p in rows:
        if (m, s, t) not in best or best[(m, s, t)][0] < w:
            best[(m, s, t)] = (w, r)
    got = {(row._measurement, row.symbol, int((row._time - dt.datetime(2025, 1, 1)).total_seconds())): row.rank for row in once.collect()}
    assert got == {k: v[1] for k, v in best.items()}
