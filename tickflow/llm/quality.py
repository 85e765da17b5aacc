"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own look and that of its neighbours speak for one of the two,
and a chain of transition weights carries the verdict from line to line.  Forward and backward
messages give each line's probability of being good, and a document's quality is their mean,
weighted by the lines' lengths.

Documents are labelled, not lines, so all lines of a labelled document are learned as of its kind:
the chain then learns how seldom the two kinds mix, and one telling line speaks for its neighbours.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, and lines in a row: longer documents are learned in pieces.
SAMPLE_DOCS, PIECE_LINES = 6_000, 50
STEPS, RATE, PENALTY = 300, 0.1, 1e-3
#: Characters whose classes are looked up at a time.
BLOCK_CHARS = 1_000_000
UPPER, LETTER, DIGIT, SPACE, POINT, SYMBOL = range(6)


@dataclass(frozen=True)
class QualityModel:
    """Weights of a line's features for "good", and of going from bad (0) or good (1) to either."""

    weights: np.ndarray
    moves: np.ndarray


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    def kind(c: str) -> int:
        category = unicodedata.category(c)
        if c.isspace():
            return SPACE
        if category in ("Lu", "Lt"):
            return UPPER
        if category[0] in "LM":
            return LETTER
        return DIGIT if category[0] == "N" else POINT if c in ".,;:?'\"-()" else SYMBOL

    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.uint8, 0x110000)


def _own_features(lines: list[str]) -> np.ndarray:
    """Shares of a line's characters and words, as columns; each also says whether it passes a few marks."""
    joined = "\n".join(lines) + "\n"
    kinds = _classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1  # with the line's end
    starts = np.cumsum(sizes) - sizes
    upper, letter, digit, space, point, symbol = (np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6))
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    inked = np.maximum(sizes - space, 1)
    shares = np.stack(
        [
            upper / np.maximum(upper + letter, 1),
            symbol / inked,
            digit / inked,
            point / inked,
            1 - distinct / np.maximum(n_words, 1),
            np.minimum(inked / np.maximum(n_words, 1) / 20, 1),
        ],
        axis=1,
    )
    marks = [shares > mark for mark in (0.05, 0.2, 0.5)]
    short = np.stack([n_words == 0, n_words < 4], axis=1)
    return np.concatenate([shares, *marks, short], axis=1).astype(np.float32)


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for every line, the lines' lengths, and the number of lines of each text.

    A line's row holds its own features and those of the lines before and after it, zeros at the ends
    of a text.  A null or empty text is one empty line.
    """
    lines = [(text or "").split("\n") for text in texts]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [line for own in lines for line in own]
    own = _own_features(flat)
    ends = np.cumsum(counts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends - counts], after[ends - 1] = 0, 0
    one = np.ones((len(own), 1), np.float32)
    return np.concatenate([one, own, before, after], axis=1), np.fromiter(map(len, flat), np.int64, len(flat)), counts


def _messages(good: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every line: what the lines up to it, and after it, say for "good".

    All chains take a step at once, the longest first, so a step costs no more than the lines in it.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]) - 1, side="right")  # chains with more than t lines
    ahead, behind = good.copy(), np.zeros_like(good)
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        m = ahead[at - 1]
        ahead[at] += np.logaddexp(m + moves[1, 1], moves[0, 1]) - np.logaddexp(m + moves[1, 0], moves[0, 0])
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        m = behind[at] + good[at]
        behind[at - 1] = np.logaddexp(m + moves[1, 1], moves[1, 0]) - np.logaddexp(m + moves[0, 1], moves[0, 0])
    return ahead, behind


def _odds_to_share(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn from documents: the lines' features, the lines of each document, and whether it is good.

    Climbs the likelihood of the labels with a penalty on large weights; the same input gives the same model.
    """
    pieces = [np.r_[np.full(n // PIECE_LINES, PIECE_LINES), n % PIECE_LINES or []].astype(np.int64) for n in counts]
    y = np.repeat(labels.astype(np.float64), counts)
    counts = np.concatenate(pieces)
    last = np.zeros(len(y), bool)
    last[np.cumsum(counts) - 1] = True
    steps = np.flatnonzero(~last)  # lines that another one follows
    seen = np.array([[np.sum((1 - y[steps]) * (1 - y[steps + 1])), 0.0], [0.0, np.sum(y[steps] * y[steps + 1])]])
    x = features.astype(np.float64)
    weights = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        moves = weights[-4:].reshape(2, 2)
        good = x @ weights[:-4]
        ahead, behind = _messages(good, moves, counts)
        share = _odds_to_share(ahead + behind)
        m, b = ahead[steps], behind[steps + 1] + good[steps + 1]
        joint = np.stack([moves[0, 0] + 0 * m, moves[0, 1] + b, moves[1, 0] + m, moves[1, 1] + m + b])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        slope = np.r_[x.T @ (y - share), seen.ravel() - expected] / len(y) - PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[:-4], weights[-4:].reshape(2, 2))


def sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The input of :func:`fit` from up to ``size`` labelled documents, the same ones in every run.

    ``labels`` has ``doc_id`` and ``quality`` 0 or 1.  Executors work out the features; texts stay there.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(size)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``size`` rows

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, _, counts = line_features(batch.column("text").to_pylist())
                ends = np.cumsum(counts)
                packed = [x[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("quality"), pa.array(counts), pa.array(packed, pa.binary())],
                    ["doc_id", "quality", "lines", "x"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality {labels.schema['quality'].dataType.simpleString()}, lines bigint, x binary"
    rows: pd.DataFrame = labelled.select("doc_id", "quality", "text").mapInArrow(features, schema).toPandas()
    rows = rows.sort_values(["doc_id", "quality", "x"], ignore_index=True)
    width = line_features([""])[0].shape[1]
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, width)
    return x, rows["lines"].to_numpy(np.int64), rows["quality"].to_numpy()


def line_shares(texts: list[str | None], model: QualityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line its probability of being good, its length, and for every text the number of lines."""
    x, lengths, counts = line_features(texts)
    good = x.astype(np.float64) @ model.weights
    ahead, behind = _messages(good, model.moves, counts)
    return _odds_to_share(ahead + behind), lengths, counts


def quality(text: Column, model: QualityModel) -> Column:
    """The quality of every text from 0 to 1: the mean of its lines' probabilities of being good, by length.

    A null or empty text counts as one empty line.  Texts are judged whole, whatever their length.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, scores = batch.to_pylist(), []
            start = size = 0
            for i, text in enumerate([*texts, None]):
                size += len(text or "")
                if start < i and (size > BLOCK_CHARS or i == len(texts)):
                    share, lengths, counts = line_shares(texts[start:i], model)
                    weight, first = lengths + 1.0, np.cumsum(counts) - counts
                    scores.append(np.add.reduceat(share * weight, first) / np.add.reduceat(weight, first))
                    start, size = i, len(text or "")
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
