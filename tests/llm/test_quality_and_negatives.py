"""Document quality by held-out accuracy and an exhaustive chain; hard negatives against all pairs."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tickflow.llm import hard_negatives, quality
from tickflow.llm import queries as Q

TEXTS = [None, "", "\n\n", "good words stand here.\nBUY!! NOW!! $$$ ###\nplain words again.", "x", "a a a a\n" * 7, "é\r\n日本語"]


def test_held_out_documents_are_judged_right(spark):
    folder = tables("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = Q.document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() >= 0.93
    assert rows.score[rows.quality == 1].median() > rows.score[rows.quality == 0].max() - 0.2


def test_messages_equal_all_ways_to_label_the_lines():
    rng = np.random.default_rng(7)
    moves, counts = rng.normal(size=(2, 2)), np.array([4, 1, 6, 4])
    good = rng.normal(size=counts.sum())
    ahead, behind = quality._messages(good, moves, counts)
    start = 0
    for n in counts:
        own, total, share = good[start : start + n], 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = math.exp(np.dot(own, labels) + sum(moves[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            share += weight * np.array(labels)
        assert np.allclose(share / total, 1 / (1 + np.exp(-(ahead + behind)[start : start + n])))
        start += n


def test_odd_texts_have_a_quality_whatever_their_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x, _, counts = quality.line_features(["some plain words here.\nand more.", "BAD!! $$$ BAD!! ###"] * 8)
    model = quality.fit(x, counts, np.array([1, 0] * 8))
    docs = spark.createDataFrame([(int(i), TEXTS[i]) for i in rng.permutation(len(TEXTS))], "id int, text string")
    got = {r.id: r.q for r in docs.select("id", quality.quality(F.col("text"), model).alias("q")).collect()}
    for i, text in enumerate(TEXTS):
        share, lengths, _ = quality.line_shares([text], model)
        assert got[i] == pytest.approx(np.average(share, weights=lengths + 1.0)) and 0 <= got[i] <= 1
    assert got[0] == got[1]
    monkeypatch.setattr(quality, "BLOCK_CHARS", 10)
    again = {r.id: r.q for r in docs.select("id", quality.quality(F.col("text"), model).alias("q")).collect()}
    assert again == pytest.approx(got)


def all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    """Hard negatives by scoring every pair of ``id, label, vector``."""
    width = max((len(v) for _, _, v in rows), default=0)
    whole = {i: (label, [math.floor(256 * c) for c in v] + [0] * (width - len(v))) for i, label, v in rows}
    found = set()
    for anchor, (label, v) in whole.items():
        if anchor % every:
            continue
        best = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, (_, w) in whole.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in best if whole[i][0] == label][:5]:
            fit = [(-s, i) for s, i in best if whole[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            found |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)}
    return found


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, i % 4, [float(x) for x in 0.3 * (centres[i % 4] + 0.6 * rng.normal(size=6))]) for i in range(300)]
    rows += [(300, 1, [0.0] * 6), (301, 2, rows[2][2]), (302, 3, rows[2][2]), (303, 9, rows[5][2]), (310, 1, [0.5, 0.5])]
    odd = [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [None, 1.0]), (403, 1, [float("nan")] * 6), (404, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id bigint, label int, embedding array<double>")
    for each in (32_768, 40):  # one block, and many
        monkeypatch.setattr(hard_negatives, "ROWS_EACH", each)
        monkeypatch.setattr(hard_negatives, "ANCHORS_EACH", each)
        usable = hard_negatives.labelled_vectors(vectors, F.col("label"))
        got = hard_negatives.hard_negatives(usable, usable.where("vec_id % 10 = 0")).collect()
        assert {tuple(r) for r in got} == all_pairs(rows, 10) and len(got) == len(all_pairs(rows, 10))


def test_hard_negatives_of_an_empty_table(spark):
    usable = hard_negatives.labelled_vectors(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>"), F.col("label"))
    assert hard_negatives.hard_negatives(usable, usable).count() == 0
