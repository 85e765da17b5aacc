"""Token ids and counts against the tokenizers' own libraries, and top-k search against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import bpe, queries, token_counts, top_k
from tickflow.llm.merges import read_ranks
from tickflow.llm.pretokens import split

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = "a1 \n\t\x1c\x85\xa0᠎​﻿ ''srevl.²Ⅷ́é中😀  "


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    odd = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(30))) for _ in range(300)]
    return [None, "", " ", "x" * 5000, "don't they've we'll 's", "a<|endoftext|>b<|endoftext|>", *odd]


def test_split_is_the_pattern(texts):
    regex = pytest.importorskip("regex")
    own = [t or "" for t in texts]
    block = split(own)
    got: list[list[str]] = [[] for _ in own]
    for owner, word in zip(block.owner.tolist(), block.words(slice(None)), strict=True):
        got[owner].append(word.decode())
    assert got == [regex.findall(PATTERN, t) for t in own]


def test_ids_are_the_librarys_and_decode_to_the_text(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = queries.tokenizer_file(queries.MULTI_RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rows = [(i % 300, t, f"s{i}") for i, t in enumerate(texts)]  # some ids repeat; the column names clash with none of the operator's
    got = bpe.encode(spark.createDataFrame(rows, "block bigint, text string, data string").repartition(3), ranks)
    found = {r.data: r for r in got.select("*", bpe.decode(F.col("ids"), ranks).alias("back"), bpe.little_endian(F.col("ids")).alias("le")).collect()}
    assert len(found) == len(rows)
    for i, text, name in rows:
        want = library.encode_ordinary(text or "")
        assert found[name].ids == want and found[name].block == i
        assert bytes(found[name].back) == (text or "").encode() and bytes(found[name].le) == np.array(want, "<u4").tobytes()
    assert bpe.encode(spark.createDataFrame([], "doc_id bigint, text string"), ranks).count() == 0


def test_counts_are_the_librarys(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.ENGLISH_TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    count = token_counts.token_count(F.col("text"), queries.tokenizer_file(queries.ENGLISH_TOKENIZER).decode())
    got = {r.i: r.n for r in spark.createDataFrame(list(enumerate(texts)), "i bigint, text string").select("i", count.alias("n")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROWS_EACH", 70)
    monkeypatch.setattr(top_k, "QUERIES_EACH", 9)
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (200, 5)) / 4  # few values, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (None, [1.0] * 5)]
    vectors = top_k.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    got: dict[int, list] = {}
    for r in top_k.exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * x)
    for q in range(0, 200, 10):
        scores = [(int(-(whole[q] @ whole[i])), i) for i in range(200) if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:4]]
    assert len(got) == 20
    few = vectors.where("vec_id < 3")
    assert top_k.exact_top_k(few, few.where("vec_id = 0")).count() == 2
    assert top_k.exact_top_k(few.limit(0), few.limit(0)).count() == 0


def test_token_ids_are_written_before_they_are_decoded(spark, capsys):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "Some text, 12 words."), (2, ""), (3, None)], "doc_id bigint, text string")
    found = corpus_pipeline.encode_text(spark, docs, "")
    found.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "CoGroups" not in plan  # one Python process for each task
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == 3 and all(r.round_trip for r in rows.values()) and rows[1].ids and not rows[2].ids
