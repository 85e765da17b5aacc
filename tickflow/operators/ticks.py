"""Topic messages to typed and cleaned ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import (
    message_text,
    parse_message,
    to_time,
    typed_fields,
)
from tickflow.schema import FIGURES, WIRE_FIELDS

# Log position columns carried next to a decoded tick.
POSITION = ["topic", "partition", "offset", "log_time"]

CLEAN_TICK_COLUMNS = [
    "symbol",
    "tick_time",
    "log_time",
    "partition",
    "offset",
    "rank",
    *FIGURES,
]


def envelope_decode(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Key and value bytes to text; the log timestamp becomes ``log_time``.

    The key is kept as ``symbol_key`` for checks, the payload as
    ``value_text``.  The envelope's ``timestamp`` is renamed so it cannot clash
    with the tick's own ``timestamp`` field.
    """
    log_time = F.col("timestamp") if "timestamp" in messages.columns else F.lit(None).cast("timestamp")
    key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
    return messages.select(
        *keep,
        log_time.alias("log_time"),
        message_text(key).alias("symbol_key"),
        message_text(F.col("value")).alias("value_text"),
    )


def json_parse(decoded: DataFrame) -> DataFrame:
    """Parse ``value_text`` once into the ``data`` struct.

    The struct comes out of a one-element generator.  Filters on decoded
    fields cannot be pushed below a generator, so the optimizer cannot copy
    the JSON parse into every predicate that reads a field: each message is
    parsed exactly once.
    """
    return decoded.select("*", F.explode(F.array(parse_message(F.col("value_text")))).alias("data"))


def struct_flatten(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Lift the ten wire fields beside the kept columns; non-objects give NULLs."""
    return parsed.select(*keep, *[F.col(f"data.{name}") for name in WIRE_FIELDS])


def tick_cast(wire: DataFrame, keep: list[str]) -> DataFrame:
    """Cast the wire text to the typed tick: int rank, double figures."""
    return wire.select(*keep, *typed_fields())


def decode_topic(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope rows to typed ticks, keeping the named envelope columns.

    ``keep`` names columns of the decoded envelope (``topic``, ``partition``,
    ``offset``, ``log_time``, ``symbol_key``, ``value_text``).  No row is
    dropped: an undecodable message becomes a tick of ten NULLs.
    """
    keep = list(POSITION if keep is None else keep)
    envelope_keep = tuple(c for c in ("topic", "partition", "offset") if c in messages.columns)
    decoded = json_parse(envelope_decode(messages, keep=envelope_keep))
    return tick_cast(struct_flatten(decoded, keep), keep)


def decode_with_validity(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`decode_topic` plus ``is_object`` and the raw wire text.

    The wire text columns are prefixed ``raw_`` so validation can tell a
    missing key from a present but unreadable one.
    """
    envelope_keep = tuple(c for c in ("topic", "partition", "offset") if c in messages.columns)
    parsed = json_parse(envelope_decode(messages, keep=envelope_keep))
    raw = [F.col(f"data.{name}").alias(f"raw_{name}") for name in WIRE_FIELDS]
    wire = parsed.select(*keep, F.col("data").isNotNull().alias("is_object"), *raw)
    return wire.select("*", *typed_fields("raw_"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per log position: rows repeated in full count once."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def decode_distinct(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Typed ticks once per log position, de-duplicated after decoding.

    Copies of a position are identical, so decoding first is safe, and the
    de-duplication then shuffles typed fields instead of raw message bytes
    (which can carry kilobytes of unused keys).
    """
    position = ["topic", "partition", "offset"]
    decoded = decode_topic(messages, keep=[*position, *[c for c in keep if c not in position]])
    return decoded.dropDuplicates(position).select(*keep, *WIRE_FIELDS)


def log_order() -> F.Column:
    """Log order of a message: log timestamp, then offset, then partition."""
    return F.struct(F.col("log_time"), F.col("offset"), F.col("partition"))


def clean_ticks(messages: DataFrame) -> DataFrame:
    """Decoded, timed and de-duplicated ticks, one per ``(symbol, tick_time)``.

    Keeps messages with a non-empty symbol and a parseable time; when a tick is
    sent more than once (retries, corrections, full copies) the last one in
    log order wins.  The de-duplication is a single keyed aggregate that
    combines map-side, so repeated rows cost little before the shuffle.
    """
    ticks = decode_topic(messages, keep=["partition", "offset", "log_time"])
    timed = ticks.select("*", to_time(F.col("timestamp")).alias("tick_time")).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("tick_time").isNotNull()
    )
    payload = ["log_time", "offset", "partition", "rank", *FIGURES]
    latest = timed.groupBy("symbol", "tick_time").agg(
        F.max(F.struct(*[F.col(c) for c in payload])).alias("t")
    )
    return latest.select("symbol", "tick_time", *[F.col(f"t.{c}").alias(c) for c in payload]).select(
        *CLEAN_TICK_COLUMNS
    )
