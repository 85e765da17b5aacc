"""Jobs over landed price-API responses: publishing, validation, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.snapshots import (
    duplicate_id_count,
    missing_key_count,
    outcome,
    parse_body,
    snapshot_scan,
    tick_encode,
    tick_project,
)
from tickflow.plans.base import load
from tickflow.session import fresh_dir
from tickflow.sinks.topic import publish

DEFAULT_LIMIT = 20
TOPIC_PARTITIONS = 6


def snapshot_publish(spark: SparkSession, tables: str, limit: int = DEFAULT_LIMIT, target: str | None = None) -> DataFrame:
    """Publish one tick per object among each response's first ``limit`` entries; return the ticks.

    The messages are appended to the topic in the folder ``target``, by default a new one.
    """
    wire = tick_project(snapshot_scan(load(spark, tables, "snapshots"), limit=limit))
    publish(tick_encode(wire, TOPIC_PARTITIONS), target or fresh_dir(spark, "topic"), partitions=TOPIC_PARTITIONS)
    return wire


def validation(snapshots: DataFrame) -> DataFrame:
    """Each response classified, with entry counts for usable bodies."""
    parsed = snapshots.withColumn(
        "data", F.when(F.col("status") == 200, parse_body(F.col("body")))
    ).withColumn("outcome", outcome(F.col("status"), F.col("data")))
    has_assets = F.col("outcome").isin("empty", "ok")
    return parsed.select(
        "poll_id",
        "fetched_at",
        "status",
        "outcome",
        F.when(has_assets, F.size("data")).alias("assets"),
        F.when(has_assets, missing_key_count(F.col("data"))).alias("missing_keys"),
        F.when(has_assets, duplicate_id_count(F.col("data"))).alias("duplicate_ids"),
    )


def snapshot_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per response: outcome, entries, entries missing keys and repeated ids."""
    return validation(load(spark, tables, "snapshots")).drop("fetched_at")


def hourly_poll_health(spark: SparkSession, tables: str) -> DataFrame:
    """Polling health per UTC hour: errors, unusable bodies and assets received."""
    v = validation(load(spark, tables, "snapshots"))
    o = F.col("outcome")
    return v.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(o == "http_error", 1)).alias("http_errors"),
        F.count(F.when(o == "unparseable", 1)).alias("unparseable"),
        F.count(F.when(o == "empty", 1)).alias("empty"),
        F.count(F.when(o == "ok", 1)).alias("ok"),
        F.coalesce(F.sum("assets"), F.lit(0)).cast("long").alias("assets"),
    )


def snapshot_landing_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Responses landed more than once collapsed to the first landing id.

    Bodies are compared through their SHA-256 digest and length, so the
    shuffle carries 40 bytes per response instead of the body text.
    """
    snapshots = load(spark, tables, "snapshots")
    return snapshots.groupBy(
        "fetched_at", "status", F.sha2("body", 256).alias("digest"), F.length("body").alias("size")
    ).agg(F.min("poll_id").alias("poll_id"), F.count(F.lit(1)).alias("copies")).select(
        "poll_id", "fetched_at", "status", "copies"
    )


# DuckDB statements of what the jobs above return, over the tables as views.
ELEMENTS_SQL = """
SELECT poll_id, fetched_at, status,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data[*]') END AS data
FROM (SELECT *, CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN body END AS j FROM snapshots)
"""

SNAPSHOT_VALIDATION_REPORT_SQL = f"""
SELECT poll_id, status, outcome,
       CASE WHEN outcome IN ('empty', 'ok') THEN len(data) END AS assets,
       CASE WHEN outcome IN ('empty', 'ok') THEN len(list_filter(data, lambda e:
            NOT coalesce(json_type(e) = 'OBJECT'
                         AND list_has_all(json_keys(e), ['id', 'rank', 'priceUsd', 'marketCapUsd', 'volumeUsd24Hr',
                                                          'changePercent24Hr', 'vwap24Hr', 'supply', 'maxSupply']), false))) END
         AS missing_keys,
       CASE WHEN outcome IN ('empty', 'ok') THEN
            len(list_filter(list_transform(data, lambda e: json_extract_string(e, '$.id')), lambda x: x IS NOT NULL))
            - len(list_distinct(list_filter(list_transform(data, lambda e: json_extract_string(e, '$.id')), lambda x: x IS NOT NULL))) END
         AS duplicate_ids
FROM (SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'http_error' WHEN data IS NULL THEN 'unparseable'
                     WHEN len(data) = 0 THEN 'empty' ELSE 'ok' END AS outcome FROM ({ELEMENTS_SQL}))
"""

HOURLY_POLL_HEALTH_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', s.fetched_at)) AS hour, count(*) AS polls,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
       count(*) FILTER (WHERE outcome = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       coalesce(sum(assets), 0) AS assets
FROM ({SNAPSHOT_VALIDATION_REPORT_SQL}) v JOIN snapshots s USING (poll_id)
GROUP BY 1
"""

SNAPSHOT_LANDING_DEDUP_SQL = """
SELECT min(poll_id) AS poll_id, timezone('UTC', fetched_at) AS fetched_at, status, count(*) AS copies
FROM snapshots GROUP BY fetched_at, status, body
"""

PUBLISHED_TICKS_SQL = f"""
SELECT poll_id, position, json_extract_string(e, '$.id') AS symbol,
       CASE WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS "timestamp",
       json_extract_string(e, '$.rank') AS rank,
       json_extract_string(e, '$.priceUsd') AS priceUsd, json_extract_string(e, '$.marketCapUsd') AS marketCapUsd,
       json_extract_string(e, '$.volumeUsd24Hr') AS volumeUsd24Hr, json_extract_string(e, '$.changePercent24Hr') AS changePercent24Hr,
       json_extract_string(e, '$.vwap24Hr') AS vwap24Hr, json_extract_string(e, '$.supply') AS supply,
       json_extract_string(e, '$.maxSupply') AS maxSupply
FROM (
  SELECT poll_id, timezone('UTC', fetched_at) AS ts, unnest(data[1:20]) AS e, unnest(range(1, len(data[1:20]) + 1)) AS position
  FROM ({ELEMENTS_SQL}) WHERE data IS NOT NULL
) WHERE json_type(e) = 'OBJECT'
"""
