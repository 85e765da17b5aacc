"""Where two tokenizers cut the same text alike, and which of their tokens belong together.

Tokens of both are byte intervals.  Sorted by start, with the running maximum of their ends, a
group breaks where a start reaches that maximum: there both tokenizers end a token.  Within a
group every token of A is linked to the tokens of B that it overlaps.  How often two tokens are
linked over the whole corpus tells which of them mean the same.

Neither tokenizer joins a character to a space after it, so a text's tokens are those of its words,
each with the spaces before it.  A task aligns a word once, however often it occurs.  Texts are
handled in blocks: a block's distinct links travel, once, to be counted over the corpus and back.
"""

from __future__ import annotations

import io
import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.merges import byte_characters
from tickflow.llm.tables import short_batches, written

#: Characters of text in a block, characters whose words are looked up at a time, and words whose alignment a task remembers.
BLOCK_CHARS, PIECE_CHARS, REMEMBERED_WORDS = 2_000_000, 200_000, 100_000
#: Words that A encodes at a time: its results take about a kilobyte a token until their ids are read.
ENCODED_WORDS = 1_000
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

_WORD_EDGE = re.compile(r"(?<=\S) (?= *[^ ])")
_ODD_SPACE = re.compile(r" (?<!\S )")  # a space that starts the text or comes after white space


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space that a tokenizer puts before it."""
    return _WORD_EDGE.split(text) if text.endswith(" ") or _ODD_SPACE.search(text) else text.split(" ")


def pieces(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``PIECE_CHARS`` characters; a longer text is a piece of its own."""
    start = size = 0
    for i, length in enumerate(lengths.tolist()):
        if i > start and size + length > PIECE_CHARS:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every range ``starts[i] .. starts[i] + sizes[i]``, one range after the other."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - sizes), sizes)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two tokenizations of the same bytes, given the sizes of their tokens.

    Returns the group of every A token and of every B token, and the links as places among A and B tokens.
    """
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_start, b_start = a_end - a_sizes, b_end - b_sizes
    start, end = np.r_[a_start, b_start], np.r_[a_end, b_end]
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.r_[False, start[order][1:] >= reached[:-1]] if len(order) else np.zeros(0, bool)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    first, last = np.searchsorted(b_end, a_start, side="right"), np.searchsorted(b_start, a_end, side="left")
    return group[: len(a_sizes)], group[len(a_sizes) :], np.repeat(np.arange(len(a_sizes)), last - first), ranges(first, last - first)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class Tokenizers:
    """The two tokenizers and the bytes of each of their tokens."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.a = tokenizers.Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        characters = byte_characters()
        vocabulary = json.loads(a_json)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(characters.get(c, 0) for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, table), np.int64, len(table)) for table in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of every word with a space before it, by A and by B (which adds the space itself)."""
        a: list[list[int]] = []
        for some in batched(words, ENCODED_WORDS):
            a += [e.ids for e in self.a.encode_batch_fast([" " + word for word in some], add_special_tokens=False)]
        return a, self.b.encode(words, num_threads=1)


@lru_cache(maxsize=1)
def _loaded(a_json: str, b_model: bytes) -> Tokenizers:
    """The tokenizers, kept for a Python process's next tasks."""
    return Tokenizers(a_json, b_model)


@dataclass
class AlignedWords:
    """Words with their alignment; the i-th word's links are ``links[first[i] : first[i] + n_links[i]]``."""

    tokenizers: Tokenizers
    place: dict[str, int] = field(default_factory=dict)
    groups: list[str | None] = field(default_factory=list)
    numbers: list[np.ndarray] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    without_groups: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, words: list[str]) -> None:
        """Align new words, all at once.  A word that the tokenizers don't give back unchanged has no groups."""
        a, b = self.tokenizers.encode(words)
        tables = (a, self.tokenizers.a_bytes), (b, self.tokenizers.b_bytes)
        raw = "".join([f" {word}" for word in words]).encode()
        if any(b"".join(map(table.__getitem__, chain.from_iterable(ids))) != raw for ids, table in tables):
            for i, word in enumerate(words):
                if any(b"".join(map(table.__getitem__, ids[i])) != (" " + word).encode() for ids, table in tables):
                    a[i], b[i] = [], []
        (a_ids, n_a), (b_ids, n_b) = _flat(a), _flat(b)
        a_sizes, b_sizes = self.tokenizers.a_sizes[a_ids], self.tokenizers.b_sizes[b_ids]
        a_group, b_group, i, j = coalesce(a_sizes, b_sizes)
        a_word, b_word = np.repeat(np.arange(len(words)), n_a), np.repeat(np.arange(len(words)), n_b)
        # In the text form a group's A ids come first, then its B ids; each id is followed by a sign.
        group, ids, word = np.r_[a_group, b_group], np.r_[a_ids, b_ids], np.r_[a_word, b_word]
        side = np.r_[np.zeros(len(a_ids), int), np.ones(len(b_ids), int)]
        order = np.lexsort((side, group))
        group, ids, word, side = group[order], ids[order], word[order], side[order]
        sign = np.full(len(ids), ",")
        sign[:-1][side[1:] != side[:-1]] = "|"
        sign[:-1][group[1:] != group[:-1]] = ";"
        sign[:-1][word[1:] != word[:-1]] = "\n"
        texts = iter("".join([f"{t}{s}" for t, s in zip(ids.tolist(), sign.tolist(), strict=True)])[:-1].split("\n"))
        known = len(self.groups)
        self.groups += [next(texts) if n else None for n in n_a.tolist()]
        self.without_groups = np.r_[self.without_groups, known + np.flatnonzero(n_a == 0)]
        self.place.update(zip(words, range(known, known + len(words)), strict=True))
        n_groups = np.bincount(word[np.r_[True, group[1:] != group[:-1]]] if len(ids) else [], minlength=len(words))
        self.numbers.append(np.stack([n_a, n_b, n_groups, np.bincount(a_word[i], minlength=len(words))]).astype(np.int64))
        self.links.append((a_ids[i] << 32) | b_ids[j])

    def places(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The places of each text's words; none for a text with a word that has no groups."""
        new = set().union(*texts).difference(self.place)
        if new:
            self.add(list(new))
        found = [np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in texts]
        bad = self.without_groups
        return [own[:0] if len(bad) and np.isin(own, bad).any() else own for own in found]


def _pack(content: tuple) -> bytes:
    return zstandard.compress(pickle.dumps(content, protocol=5), 3)


def _small(values: np.ndarray) -> tuple[int, bytes]:
    """Numbers by their byte planes, which compress well."""
    return len(values), values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _restored(packed: tuple[int, bytes]) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed[1], np.uint8).reshape(4, packed[0]).T).view("<i4").ravel().astype(np.int64)


def align(docs: DataFrame, a_json: str, b_model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the alignment of tokenizers A and B in place of the text.

    A is a byte-level BPE tokenizer (its ``.json`` file's text) and B a piece tokenizer that adds a space
    before the text (its ``.model`` file).  New columns: the numbers of tokens, groups and links; ``n_best``,
    how many links are as frequent in the whole corpus as any link of their B token; ``count_sum``, the
    links' corpus counts added up; and ``groups``, such as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty
    or changed by a tokenizer have zeros and no groups.  Repeated rows and other columns stay; a column
    named like a new one is refused.
    """
    kept = [c for c in docs.columns if c != text_col]
    if clash := sorted({c.lower() for c in kept} & {*NUMBERS, "groups"}):
        raise ValueError(f"docs already has columns that alignment adds: {', '.join(clash)}")
    source = docs.select(F.col(text_col).alias("_text"), F.struct(F.lit(0).alias("_"), *kept).alias("_row"))

    def align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        known = AlignedWords(_loaded(a_json, b_model))
        rows: list[pa.RecordBatch] = []
        texts: list[np.ndarray] = []
        size = 0

        def result() -> pa.RecordBatch:
            """A block's distinct links and how often each occurs, and all that its texts' results need beside their corpus counts."""
            numbers, links = np.concatenate(known.numbers, axis=1), np.concatenate(known.links)
            first = np.cumsum(numbers[3]) - numbers[3]
            used, place, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            own = links[ranges(first[used], numbers[3][used])]
            distinct, link = np.unique(own, return_inverse=True)
            counts = np.bincount(link, weights=np.repeat(times, numbers[3][used]), minlength=len(distinct)).astype(np.int64)
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, rows[0].schema) as writer:
                for row in rows:
                    writer.write_batch(row)
            words = (numbers[:, used], "\n".join(known.groups[i] for i in used.tolist()), _small(link))
            data = _pack((sink.getvalue(), np.fromiter(map(len, texts), np.int64, len(texts)), _small(place), words))
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([data], pa.binary()), pa.array([distinct]), pa.array([counts])], ["block", "data", "links", "counts"]
            )

        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column("_text")), 0).to_numpy()
            for start, end in pieces(lengths):
                piece = batch.slice(start, end - start)
                texts += known.places([words_of(text) if text else [] for text in piece.column("_text").to_pylist()])
                rows.append(piece.select(["_row"]))
                size += int(lengths[start:end].sum())
                if size >= BLOCK_CHARS:
                    yield result()
                    block, size, rows, texts = block + 1, 0, [], []
                    if len(known.groups) > REMEMBERED_WORDS:
                        known = AlignedWords(known.tokenizers)
        if rows:
            if not known.numbers:
                known.add(["a"])
            yield result()

    aligned = source.mapInArrow(align_blocks, "block bigint, data binary, links array<bigint>, counts array<bigint>")
    with short_batches(docs.sparkSession):
        blocks = written(aligned, "aligned-blocks")
    found = blocks.select("block", F.posexplode(F.arrays_zip("links", "counts")).alias("at", "l"))
    found = found.select("block", "at", F.col("l.links").alias("link"), F.col("l.counts").alias("n"))
    totals = found.groupBy("link").agg(F.sum("n").alias("total"))
    b = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    highest = totals.groupBy(b).agg(F.max("total").alias("highest"))  # one row for each token of B
    ranked = totals.select("*", b).join(highest, "b").select("link", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = found.select("block", "at", "link").join(ranked, "link").select(F.col("block").alias("of"), "at", "total", "best")

    def finish(block: pa.Table, counts: pa.Table) -> pa.Table:
        inside, lengths, place, (numbers, groups, link) = pickle.loads(zstandard.decompress(block["data"][0].as_py()))
        place, link, groups = _restored(place), _restored(link), groups.split("\n")
        at = counts["at"].to_numpy()
        total, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        total[at], best[at] = counts["total"].to_numpy(), counts["best"].to_numpy()
        edges = np.r_[0, np.cumsum(numbers[3])]

        def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values)][ends])

        per_word = [*numbers, sums(best[link], edges), sums(total[link], edges)]
        ends = np.r_[0, np.cumsum(lengths)]
        texts = [";".join([groups[w] for w in place[i:j].tolist()]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        own = pa.ipc.open_stream(inside).read_all()["_row"].combine_chunks()
        own = own.chunk(0) if isinstance(own, pa.ChunkedArray) else own
        columns = [own.field(i + 1) for i in range(len(kept))] + [pa.array(sums(values[place], ends)) for values in per_word]
        return pa.Table.from_arrays([*columns, pa.array(texts, pa.string())], [*kept, *NUMBERS, "groups"])

    schema = T.StructType([docs.schema[c] for c in kept])
    for name in NUMBERS:
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups", T.StringType())
    return blocks.select("block", "data").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(finish, schema)
