"""Decoding rules on built rows, including malformed and edge-case values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickflow.functions.decode import to_figure, to_rank, to_time
from tickflow.operators.points import point_time, zero_fill
from tickflow.operators.ticks import decode_topic

RANKS = [
    ("7", 7), ("+7", 7), (" 7 ", 7), ("1.9", 1), ("-1.9", -1), ("1.", 1), (".5", 0), ("3.0", 3),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None), ("1e3", None),
    ("", None), ("abc", None), ("1.2.3", None), ("1_000", None), ("0x10", None), ("+", None), (None, None),
]

FIGURES = [
    ("7", 7.0), ("+7", 7.0), (" 12.5 ", 12.5), ("1.9", 1.9), ("-1.9", -1.9), ("1.", 1.0), (".5", 0.5),
    ("1e3", 1000.0), ("1E-4", 1e-4), ("2147483648", 2147483648.0), ("-0.0", -0.0), ("NaN", math.nan),
    ("Infinity", math.inf), ("-Infinity", -math.inf), ("1e400", math.inf), ('"NaN"', math.nan),
    ("", None), ("abc", None), ("n/a", None), ("-", None), ("1,234.5", None), ("1.2.3", None),
    ("1_000", None), ("0x10", None), ("1.5d", None), (".", None), (None, None),
]

TIMES = [
    ("2024-01-01T00:00:07.179575", dt.datetime(2024, 1, 1, 0, 0, 7, 179575)),
    ("2024-01-01T00:00:07", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01 00:00:07.5", dt.datetime(2024, 1, 1, 0, 0, 7, 500000)),
    ("2024-01-01T00:00:07+07:00", dt.datetime(2023, 12, 31, 17, 0, 7)),
    ("2024-01-01T00:00:07Z", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T00:00:07.1+00:00", dt.datetime(2024, 1, 1, 0, 0, 7, 100000)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    ("junk", None), ("", None), ("2024-13-01T00:00:00", None), ("2024", None), (None, None),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    if isinstance(b, float):
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def test_rank_text(spark):
    rows = spark.createDataFrame([(t,) for t, _ in RANKS], "t string").select("t", to_rank(F.col("t")).alias("v")).collect()
    got = {r.t: r.v for r in rows}
    for text, want in RANKS:
        assert got[text] == want, text


def test_figure_text(spark):
    rows = spark.createDataFrame([(t,) for t, _ in FIGURES], "t string").select("t", to_figure(F.col("t")).alias("v")).collect()
    got = {r.t: r.v for r in rows}
    for text, want in FIGURES:
        assert _same(got[text], want), (text, got[text], want)


def test_time_text(spark):
    rows = spark.createDataFrame([(t,) for t, _ in TIMES], "t string").select("t", to_time(F.col("t")).alias("v")).collect()
    got = {r.t: r.v for r in rows}
    for text, want in TIMES:
        assert got[text] == want, (text, got[text], want)


def test_json_values(spark):
    # Made-up message values for the test, valid and broken.
    values = [
        ('{"symbol":"a","rank":"1","priceUsd":"2.50"}', ("a", 1, 2.5)),
        ('{"symbol":"a","rank":1,"priceUsd":2.50}', ("a", 1, 2.5)),
        ('{"symbol":"a","x":1}', ("a", None, None)),
        ('{"Symbol":"a","rank":"1"}', (None, 1, None)),
        ('{"symbol":"a","symbol":"b"}', ("b", None, None)),
        ("{'symbol':'a'}", (None, None, None)),
        ('{"symbol":"a","rank":', (None, None, None)),
        ("junk", (None, None, None)),
        ("null", (None, None, None)),
        ("{}", (None, None, None)),
        ('[{"symbol":"a"}]', (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ]
    df = spark.createDataFrame([(v.encode() if v is not None else None, i) for i, (v, _) in enumerate(values)], "value binary, offset long")
    got = {r.offset: (r.symbol, r.rank, r.priceUsd) for r in decode_topic(df, keep=["offset"]).collect()}
    assert len(got) == len(values), "no row is dropped"
    for i, (_, want) in enumerate(values):
        assert got[i] == want, (values[i][0], got[i], want)


def test_zero_fill_and_point_time(spark):
    df = spark.createDataFrame(
        [(None, None), (-0.0, "junk"), (math.nan, "2024-01-01T00:00:00"), (math.inf, None), (5.0, "2024-01-01")],
        "x double, t string",
    )
    now = dt.datetime(2030, 1, 1)
    rows = df.select(zero_fill(F.col("x")).alias("z"), point_time(F.col("t"), F.lit(now)).alias("p")).collect()
    z = [r.z for r in rows]
    assert z[0] == 0.0 and math.copysign(1, z[1]) == 1.0 and math.isnan(z[2]) and z[3] == math.inf and z[4] == 5.0
    assert [r.p for r in rows] == [now, None, dt.datetime(2024, 1, 1), now, dt.datetime(2024, 1, 1)]


#: Made-up message texts, and whether each is one JSON object.
OBJECTS = [
    ('{"symbol":"a"}', True), ('\n\t {"symbol":"a"}\r\n', True), ('{"symbol":"a","note":"] } ["}', True),
    ('{"symbol":"a"} junk}', False), ('{"symbol":"a"}{"symbol":"b"}', False), ('{"symbol":"a"},{"symbol":"b"}', False),
    ('{"symbol":"a"}],[{"symbol":"b"}', False), ('{"symbol":"a"}]', False), ('[{"symbol":"a"}]', False), ('{"symbol":"a","rank":NaN}', False),
    ("{'symbol':'a'}", False), ('{"symbol":"a"', False), ("5", False), ("null", False), ("", False), (None, False),
]


def test_only_one_whole_object_counts(spark):
    rows = [(i, None if text is None else bytearray(text.encode()), 0, i) for i, (text, _) in enumerate(OBJECTS)]
    messages = spark.createDataFrame(rows, "offset bigint, value binary, partition int, n int").select(
        "offset", "value", "partition", F.lit(None).cast("binary").alias("key"), F.lit("t").alias("topic"), F.timestamp_seconds("n").alias("timestamp")
    )
    got = {r.offset: r.symbol for r in decode_topic(messages, keep=["offset"]).collect()}
    assert got == {i: "a" if whole else None for i, (_, whole) in enumerate(OBJECTS)}
