"""Alignment of two tokenizers, and exact token ids of words that weak hashes confuse."""

from __future__ import annotations

import base64
import collections
import os

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from tickflow.llm import alignment, bpe, token_counts
from tickflow.llm.merges import byte_characters
from tickflow.llm.queries import ENGLISH_TOKENIZER, MULTI_RANKS, PIECES, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "   ", "x ", "x  ", "a b  c", "  x", "a\n b", "a\n  b\t c ", "é ̈x a ́b", "<|endoftext|> hi <s> </s>", "▁x ▁ y",
    "ｆｕｌｌ ﬁ 1½", "日本語 テキスト  。", "a;\r b\r\n c;\r", "🙂 🙂👍🏽", "x" * 3000, "a b " * 500, "\x1c a\x1c b\u0085 c", "it's  we're  don't",
    "﻿ hi", "\x00 null", "0 1 22  333", "it's  we're  don't", "unbelievable misunderstandings " * 40,
]


def step_by_step(texts: list[str | None]) -> dict[int, tuple]:
    """The same numbers from the tokenizers' own libraries, one token after the other."""
    a_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_file(ENGLISH_TOKENIZER).decode())
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(PIECES))
    characters = byte_characters()
    found, counts = [], collections.Counter()
    for text in texts:
        a, b = [], []
        if text:
            a = [(i, bytes(characters[c] for c in a_tokenizer.id_to_token(i))) for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids]
            for i in b_tokenizer.encode(text):
                piece = b_tokenizer.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()))
            if {b"".join(raw for _, raw in side) for side in (a, b)} != {(" " + text).encode()}:
                a, b = [], []
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, raw in side:
                own.append((i, at, at + len(raw)))
                at += len(raw)
            spans.append(own)
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in spans))
            start = end
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = collections.defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return {
        k: (a, b, n, len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for k, (a, b, n, links, groups) in enumerate(found)
    }


def test_alignment_equals_a_step_by_step_version(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("link", F.lit("own column"))
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 2_000)  # several blocks
    monkeypatch.setattr(alignment, "PIECE_CHARS", 300)
    got = alignment.align(docs, tokenizer_file(ENGLISH_TOKENIZER).decode(), tokenizer_file(PIECES)).collect()
    assert {r.id: tuple(r[c] for c in (*alignment.NUMBERS, "groups")) for r in got} == step_by_step(TEXTS)
    assert {r.link for r in got} == {"own column"}


def test_alignment_of_empty_tables_and_clashing_columns(spark):
    files = tokenizer_file(ENGLISH_TOKENIZER).decode(), tokenizer_file(PIECES)
    assert alignment.align(spark.createDataFrame([], "id int, text string"), *files).count() == 0
    with pytest.raises(ValueError, match="n_links"):
        alignment.align(spark.createDataFrame([], "N_links int, text string"), *files)


def test_alignment_reads_few_texts_at_a_time_and_restores_the_setting(spark, monkeypatch):
    key, seen, write = "spark.sql.execution.arrow.maxRecordsPerBatch", [], alignment.written
    monkeypatch.setattr(alignment, "written", lambda df, name: seen.append(int(spark.conf.get(key))) or write(df, name))
    before = spark.conf.get(key)
    alignment.align(spark.createDataFrame([(1, "a b")], "id int, text string"), tokenizer_file(ENGLISH_TOKENIZER).decode(), tokenizer_file(PIECES))
    assert seen == [1_000] and spark.conf.get(key) == before


def test_words_are_encoded_few_at_a_time_and_those_without_groups_are_kept():
    tokenizer = alignment.Tokenizers(tokenizer_file(ENGLISH_TOKENIZER).decode(), tokenizer_file(PIECES))
    encode, sizes = tokenizer.a.encode_batch_fast, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return encode(words, **options)

    tokenizer.a = Counting()
    known = alignment.AlignedWords(tokenizer)
    texts = [[f"w{i}" for i in range(2_500)], ["▁x", "plain"], ["plain"]]  # B turns the first sign into a space
    assert [len(own) for own in known.places(texts)] == [2_500, 0, 1]
    assert [len(own) for own in known.places([["plain", "▁x"], ["w1"]])] == [0, 1]
    assert sum(sizes) == 2_502 and max(sizes) <= 1_000


def alternating(size: int, x: str, y: str) -> str:
    """A word whose letters follow the parity of the bits of their places: hashes modulo a power of two confuse x and y."""
    return "".join(x if bin(i).count("1") % 2 else y for i in range(size))


def test_long_words_with_few_letters_keep_their_own_tokens(spark):
    texts = [alternating(n, *pair) for n in (1024, 2048) for pair in ("aq", "qa", "bc", "cb")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ranks = tokenizer_file(MULTI_RANKS)
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    assert {r.id: r.ids for r in bpe.encode(docs, ranks).collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
    english = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ENGLISH_TOKENIZER))
    counted = docs.select("id", token_counts.token_count(F.col("text"), tokenizer_file(ENGLISH_TOKENIZER).decode()).alias("n"))
    assert {r.id: r.n for r in counted.collect()} == {i: len(english.encode(t).ids) for i, t in enumerate(texts)}
