"""One entry point for the long-running streams, driven by a configuration mapping.

Example configuration (JSON or a Python dict)::

    {
      "source": {"format": "kafka", "servers": "broker:9092", "topic": "ticks",
                 "starting_offsets": "earliest", "max_per_trigger": 100000,
                 "options_from_env": {"kafka.sasl.jaas.config": "KAFKA_JAAS"}},
      "speed": {"store": "s3a://ticks/points", "metrics": "s3a://ticks/metrics",
                "checkpoint": "s3a://ticks/checkpoints/speed", "on_error": "fail"},
      "deliver": {"url": "https://series.example:8086", "organisation": "ticks", "bucket": "prices",
                  "token_from_env": "SERIES_TOKEN", "ledger": "s3a://ticks/ledger",
                  "checkpoint": "s3a://ticks/checkpoints/deliver", "points_per_request": 20, "retention": "7 days"},
      "lake": {"path": "s3a://ticks/lake", "checkpoint": "s3a://ticks/checkpoints/lake"},
      "trigger": {"processing_time": "60 seconds"}
    }

Secrets are never written in the configuration: ``options_from_env`` names
environment variables whose values become source options, and object-store
keys come from :func:`tickflow.session.s3a_settings` fed by the caller.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.schema import DEFAULT_MEASUREMENT, DEFAULT_TOPIC
from tickflow.session import ensure_utc
from tickflow.streaming.lake import check_lake_and_checkpoint, lake_ticks_of, lake_writer
from tickflow.streaming.source import read_topic_stream
from tickflow.sinks.delivery import http_server
from tickflow.streaming.speed import current_points, delivery_writer, speed_writer


def source_stream(spark: SparkSession, source: dict) -> DataFrame:
    """The topic stream described by the ``source`` section."""
    options = dict(source.get("options", {}))
    for option, variable in source.get("options_from_env", {}).items():
        options[option] = os.environ[variable]
    fmt = source.get("format", "parquet")
    location = source["servers"] if fmt == "kafka" else source["path"]
    return read_topic_stream(
        spark,
        location,
        fmt=fmt,
        topic=source.get("topic", DEFAULT_TOPIC),
        starting_offsets=source.get("starting_offsets", "earliest"),
        max_per_trigger=source.get("max_per_trigger"),
        options=options,
    )


def _trigger(writer, trigger: dict | None):
    trigger = trigger or {"available_now": True}
    if trigger.get("available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger["processing_time"])


def _now(section: dict) -> dt.datetime:
    """The time that stands in for missing tick times."""
    return dt.datetime.fromisoformat(section["now"]) if "now" in section else dt.datetime.now(dt.timezone.utc)


def start(spark: SparkSession, job: str, config: dict):
    """Start the ``speed``, ``deliver`` or ``lake`` stream from ``config``; returns the running query.

    Failures surface through the query (``awaitTermination`` raises).
    """
    ensure_utc(spark)
    stream = source_stream(spark, config["source"])
    if job == "speed":
        section = config["speed"]
        writer = stream.writeStream.foreachBatch(
            speed_writer(
                section["store"],
                section["metrics"],
                section.get("errors", section["metrics"].rstrip("/") + "_errors"),
                _now(section),
                section.get("measurement", DEFAULT_MEASUREMENT),
                section.get("on_error", "fail"),
            )
        ).option("checkpointLocation", section["checkpoint"])
        return _trigger(writer, config.get("trigger")).start()
    if job == "lake":
        section = config["lake"]
        check_lake_and_checkpoint(spark, section["path"], section["checkpoint"])
        writer = lake_ticks_of(stream).writeStream.foreachBatch(lake_writer(section["path"], section.get("compact_every")))
        return _trigger(writer.option("checkpointLocation", section["checkpoint"]), config.get("trigger")).start()
    if job == "deliver":
        section = config["deliver"]
        send = http_server(section["url"], section["organisation"], section["bucket"], os.environ[section["token_from_env"]])
        write = delivery_writer(
            send,
            section["ledger"],
            section.get("errors", section["ledger"].rstrip("/") + "_errors"),
            section.get("on_error", "fail"),
            section.get("points_per_request", 20),
        )
        points = current_points(stream, _now(section), section.get("measurement", DEFAULT_MEASUREMENT), section.get("retention"))
        writer = points.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", section["checkpoint"])
        return _trigger(writer, config.get("trigger")).start()
    raise ValueError(f"unknown stream {job!r}; use 'speed', 'deliver' or 'lake'")
