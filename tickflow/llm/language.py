"""Language identification with string kernels.

Two texts are alike when they share many character n-grams of 1 to 4 characters: the kernel
counts the n-grams present in both, divided by the roots of both numbers of n-grams.  A bounded
sample of labelled texts serves as landmarks (Nyström); one ridge regression for each language
against the rest learns from their kernel values.  As the kernel is linear in the presence
vectors, landmarks and regressions fold into one weight for each n-gram and language, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.pretokens import LETTER, _classes

#: N-grams are told apart by hashes below this number.
GRAM_BUCKETS = 1 << 15
LONGEST_GRAM = 4
UNKNOWN = "und"


def _presence(texts: list[str]) -> np.ndarray:
    """One row for each text, 1 where an n-gram of that hash occurs, scaled to length 1."""
    texts = [t.lower() for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    row, left = np.repeat(np.arange(len(texts)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    present = np.zeros((len(texts), GRAM_BUCKETS), np.float32)
    key = np.zeros(len(chars), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        key = key[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :] + np.uint32(n)
        mixed = key * np.uint32(0x9E3779B1)
        inside = left[: len(key)] >= n
        present[row[: len(key)][inside], (mixed >> np.uint32(17))[inside]] = 1
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _has_letter(text: str) -> bool:
    return text.isascii() and any(map(str.isalpha, text)) or bool((_classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)] == LETTER).any())


@dataclass
class LanguageModel:
    """One weight for each n-gram hash and language."""

    languages: list[str]
    weights: np.ndarray


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 1e-2) -> LanguageModel:
    """Learn from labelled texts; the first ``landmarks`` of them are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((GRAM_BUCKETS, 0), np.float32))
    marks = _presence(texts[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    features = np.concatenate([(_presence(texts[i : i + 64]) @ marks.T).astype(np.float64) @ whiten for i in range(0, len(texts), 64)])
    targets = np.array([[float(a == b) for b in names] for a in languages])
    weight = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]  # every language counts alike
    weighted = features * weight[:, None]
    solution = np.linalg.solve(features.T @ weighted + ridge * weight.sum() / len(texts) * np.eye(features.shape[1]), weighted.T @ targets)
    return LanguageModel(names, (marks.T @ (whiten @ solution)).astype(np.float32))


def sample(labelled: DataFrame, per_language: int = 400) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` texts of each language of ``labelled`` (``doc_id``, ``text``, ``lang``), mixed.

    The choice goes by a hash of the id, so it is the same on every run.  Only ids are ranked;
    the chosen texts are then read by id.
    """
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= per_language)
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect()]
    if not ids:
        return [], []
    rows = labelled.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang").orderBy(order, "text").limit(4 * len(ids)).collect()
    return [r.text for r in rows], [r.lang for r in rows]


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)``: the likeliest language and the share it holds of all languages' scores.

    A null text, or one without any letter, is ``und`` with score 0, as is every text where the
    model knows no language.  Texts are read whole; of equal scores the first name wins.
    """

    @F.arrow_udf("lang string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            texts = ((i, t.as_py() or "") for i, t in enumerate(batch))  # few are in memory at a time
            for group in batched(((i, t) for i, t in texts if model.languages and _has_letter(t)), 64):
                rows = [i for i, _ in group]
                found = np.clip(_presence([t for _, t in group]) @ model.weights, 1e-6, 1)
                best = found.argmax(axis=1)
                scores[rows] = found.max(axis=1) / found.sum(axis=1)
                for i, b in zip(rows, best.tolist(), strict=True):
                    names[i] = model.languages[b]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return of.asNondeterministic()(text)  # else a filter on the language predicts it once more, in a second Python process
