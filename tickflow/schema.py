"""Schemas of every table the jobs read or write.

All columns are nullable.  Readers always pass an explicit schema so that an
empty folder reads as zero rows and no job pays for schema inference.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import types as T

# The seven market figures of a tick, in wire order.
FIGURES = [
    "priceUsd",
    "marketCapUsd",
    "volumeUsd24Hr",
    "changePercent24Hr",
    "vwap24Hr",
    "supply",
    "maxSupply",
]

# The ten fields of a wire message, in wire order.
WIRE_FIELDS = ["symbol", "timestamp", "rank", *FIGURES]

# Point fields in the order a point carries them.
POINT_FIELDS = ["rank", *FIGURES]

# Names that this deployment's stored data carry.
_DEPLOYMENT = json.loads(Path(__file__).with_name("deployment.json").read_text())
DEFAULT_TOPIC: str = _DEPLOYMENT["topic"]
DEFAULT_MEASUREMENT: str = _DEPLOYMENT["measurement"]

WIRE_TICK = T.StructType([T.StructField(name, T.StringType()) for name in WIRE_FIELDS])

TYPED_TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        *[T.StructField(name, T.DoubleType()) for name in FIGURES],
    ]
)

# Spark's Kafka source columns; the local topic form keeps the same layout.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POINT = T.StructType(
    [
        T.StructField("_measurement", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("_time", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        *[T.StructField(name, T.DoubleType()) for name in FIGURES],
    ]
)

# A point as stored: every write keeps its order and the micro-batch that wrote it.
STORED_POINT = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        *POINT.fields,
    ]
)

# A point as the live store keeps it.  Streams and batch jobs share one order of writes, see
# `tickflow.operators.points.log_write_id`; it needs more digits than a long has.
LIVE_POINT = T.StructType([T.StructField("write_id", T.DecimalType(38, 0)), *STORED_POINT.fields[1:]])

SNAPSHOT = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ASSET = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("max_supply", T.DoubleType()),
        T.StructField("explorer", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

TICK_REVIEW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

# Progress of a topic consumer: `end_offset` is the next offset it will read.
STREAM_COMMIT = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("consumer", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# One asset entry of a price-API response.  Every key is read as text so a
# number, a string or a null all survive; `name`, `symbol` and `explorer` are
# only used by the catalog jobs.
API_ASSET_KEYS = ["id", "rank", "symbol", "name", "explorer", *FIGURES]
API_ASSET = T.StructType([T.StructField(name, T.StringType()) for name in API_ASSET_KEYS])

TABLES = {
    "assets": ASSET,
    "snapshots": SNAPSHOT,
    "topic_messages": ENVELOPE,
    "tick_reviews": TICK_REVIEW,
    "lake_ticks": TYPED_TICK,
    "stored_points": STORED_POINT,
    "stream_commits": STREAM_COMMIT,
    "serving_documents": TYPED_TICK,
}
