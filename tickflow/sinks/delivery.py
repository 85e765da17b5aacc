"""Delivering points to a time-series server as numbered line-protocol requests.

Executors form the requests and send them.  Every answer goes to a ledger, a
table with one part per batch (:mod:`tickflow.sinks.versioned`), so a batch
that is sent again leaves out the requests that have arrived.  Requests are
numbered by their content's place in the batch: the same batch gives the same
requests.  A task that is repeated after it lost its executor may send a
request twice, which changes nothing on a server that keeps the last write.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.decode import point_of_line
from tickflow.operators.points import POINT_COLUMNS, POINT_KEY
from tickflow.sinks import versioned
from tickflow.sinks.points import line_protocol_lines

# Sends one request; returns why the server refused it, or None when it arrived.
Send = Callable[[list[str]], str | None]

_REQUEST = "request string, lines array<string>"
LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("request", T.StringType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("refused", T.StringType()),
        T.StructField("lines", T.ArrayType(T.StringType())),
    ]
)


class Refused(RuntimeError):
    """The server refused requests of a batch."""


def http_server(url: str, organisation: str, bucket: str, token: str, timeout: float = 30.0) -> Send:
    """Send to a time-series server's HTTP write endpoint.  Errors other than a refusal are raised, and the task tries again."""
    query = urllib.parse.urlencode({"org": organisation, "bucket": bucket, "precision": "ns"})

    def send(lines: list[str]) -> str | None:
        request = urllib.request.Request(
            f"{url.rstrip('/')}/api/v2/write?{query}",
            data="\n".join(lines).encode(),
            headers={"Authorization": f"Token {token}", "Content-Type": "text/plain; charset=utf-8"},
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout):
                return None
        except urllib.error.HTTPError as error:
            if error.code >= 500 or error.code == 429:
                raise
            return f"{error.code} {error.reason}"

    return send


def ledger_only(lines: list[str]) -> None:
    """A stand-in for a server: every request arrives, and the ledger is where it is kept."""


def _form_requests(size: int):
    def form(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, waiting = TaskContext.get().partitionId(), 0, []
        for frame in frames:
            waiting.extend(frame["line"])
            full = len(waiting) // size
            chunks = [waiting[i * size : (i + 1) * size] for i in range(full)]
            yield pd.DataFrame({"request": [f"{task}-{number + i}" for i in range(full)], "lines": chunks})
            number, waiting = number + full, waiting[full * size :]
        if waiting:
            yield pd.DataFrame({"request": [f"{task}-{number}"], "lines": [waiting]})

    return form


def _send_requests(send: Send, keep_lines: bool):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            answers = [send(list(lines)) for lines in frame["lines"]]
            kept = frame["lines"] if keep_lines else [None] * len(frame)
            yield pd.DataFrame(
                {"request": frame["request"], "points": [len(lines) for lines in frame["lines"]], "refused": answers, "lines": kept}
            )

    return run


def read_ledger(spark: SparkSession, ledger: str, batch_id: int | None = None) -> DataFrame:
    """The answers to all requests, or to those of one batch."""
    keys = None if batch_id is None else lambda key: key == str(batch_id)
    return versioned.read_current(spark, ledger, LEDGER, keys=keys)


def deliver(
    points: DataFrame, send: Send, ledger: str, batch_id: int, per_request: int = 20, connections: int = 8, keep_lines: bool = False
) -> None:
    """Send a batch of points, one row each, and raise :class:`Refused` if the server refuses any of them.

    ``connections`` tasks send at once; a batch that is sent again must be sent with the same number.
    With ``keep_lines`` the ledger keeps what was sent.
    """
    spark = points.sparkSession
    placed = points.repartition(connections, *POINT_KEY).sortWithinPartitions(*POINT_KEY)
    requests = line_protocol_lines(placed).mapInPandas(_form_requests(per_request), _REQUEST)
    arrived = read_ledger(spark, ledger, batch_id).where("refused IS NULL").select("request")
    answers = requests.join(arrived, "request", "left_anti").mapInPandas(
        _send_requests(send, keep_lines), "request string, points int, refused string, lines array<string>"
    )
    rows = answers.select(F.lit(batch_id).cast("long").alias("batch_id"), "request", "points", "refused", "lines")
    parts = [part._replace(key=str(batch_id)) for part in versioned.write_parts(rows, ledger)]
    versioned.commit(spark, ledger, parts)
    refused = versioned.read_parts(spark, ledger, parts, LEDGER).where("refused IS NOT NULL")
    count, reason = refused.agg(F.count(F.lit(1)), F.min("refused")).first()
    if count:
        raise Refused(f"{count} requests of batch {batch_id} refused, such as: {reason}")


def arrived_points(spark: SparkSession, ledger: str) -> DataFrame:
    """The points that a ledger with kept lines holds: of each point what arrived last."""
    sent = read_ledger(spark, ledger).where("refused IS NULL").select("batch_id", F.explode("lines").alias("line"))
    points = sent.select("batch_id", point_of_line(F.col("line")).alias("p")).select("batch_id", "p.*")
    rest = [c for c in POINT_COLUMNS if c not in POINT_KEY]
    # A struct holds the fields, because a field left out of the last line must come out as NULL.
    last = points.groupBy(*POINT_KEY).agg(F.max_by(F.struct(*rest), "batch_id").alias("p"))
    return last.select(*POINT_KEY, "p.*")
