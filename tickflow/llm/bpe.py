"""Byte-level BPE over a whole corpus: every distinct word is encoded once, wherever it occurs.

Texts are split into words in blocks.  Each block sends its distinct words to the tasks that look
after those words; such a task encodes a word once for all blocks, and the ids go back to the
block, which puts them in order by the positions at which the words stand.  A word of any
frequency is one entry for each block, so frequent words make no hot task, and what moves is
packed and compressed: no text travels.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tickflow.llm.merges import merge_pairs, read_ranks, single_bytes
from tickflow.llm.pretokens import blocks, split

PARCEL = "key bigint, block bigint, data binary"

def _pack(*parts: np.ndarray | bytes) -> bytes:
    """Arrays of integers by their byte planes, which compress well, and bytes as they are."""
    planes = [p if isinstance(p, bytes) else (len(p), p.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()) for p in parts]
    return zstandard.compress(pickle.dumps(planes), 3)


def _unpack(data: bytes) -> list[np.ndarray | bytes]:
    planes = pickle.load(io.BytesIO(zstandard.decompress(data)))
    return [p if isinstance(p, bytes) else np.ascontiguousarray(np.frombuffer(p[1], np.uint8).reshape(4, p[0]).T).view("<i4").ravel() for p in planes]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every range ``starts[i] .. starts[i] + sizes[i]``, one range after the other."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - sizes), sizes)


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """``docs`` with ``ids array<int>`` in place of the text: its tokens by the ``.tiktoken`` file ``ranks``.

    Each match of the split pattern is encoded by itself and no special token is added, so the ids
    are those of the tokenizer's own library.  A null or empty text has no ids; repeated rows and
    all other columns stay.  ``buckets`` is into how many parts the distinct words are dealt.
    ``docs`` should be a table or a written result, whose rows come in the same order when a lost
    task is run again.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in docs.columns if c != text_col]
    source = docs.select(F.col(text_col).alias("_text"), F.struct(F.lit(0).alias("_"), *kept).alias("_row"))

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column("_text")), 0).to_pylist()
            for start, end in blocks(lengths):
                rows = batch.slice(start, end - start)
                pieces = split([t or "" for t in rows.column("_text").to_pylist()])
                hashes, index, place = pieces.distinct()
                # Words are numbered by frequency, because small numbers compress well, and lie in that order in
                # their buckets; so the buckets of all numbers say where each word is.
                by_count = np.argsort(-np.bincount(place, minlength=len(hashes)), kind="stable")
                number = np.empty(len(hashes), np.int64)
                number[by_count] = np.arange(len(hashes))
                bucket = (((hashes >> np.uint64(30)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)[by_count]
                dealt_out = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[dealt_out], np.arange(buckets + 1))
                index = index[by_count][dealt_out]
                words, sizes = pieces.words(index), pieces.ends[index] - pieces.starts[index]
                sink = io.BytesIO()
                row = rows.select(["_row"])
                with pa.ipc.new_stream(sink, row.schema) as writer:
                    writer.write_batch(row)
                keys = [block]
                parcels = [_pack(sink.getvalue(), np.bincount(pieces.owner, minlength=end - start), number[place], bucket)]
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    i, j = edges[b], edges[b + 1]
                    keys.append(-1 - b)
                    parcels.append(_pack(b"".join(words[i:j]), sizes[i:j]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(np.full(len(keys), block)), pa.array(parcels, pa.binary())], ["key", "block", "data"]
                )
                block += 1

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = read_ranks(ranks)
        now, known = 0, {}
        for batch in batches:
            out = []
            for key, data in zip(batch.column("key").to_pylist(), batch.column("data").to_pylist(), strict=True):
                if key != now:
                    now, known = key, {}
                joined, sizes = _unpack(data)
                ends = np.cumsum(sizes).tolist()
                ids = []
                for a, b in zip([0, *ends[:-1]], ends, strict=True):
                    word = joined[a:b]
                    if (own := known.get(word)) is None:
                        whole = rank.get(word)
                        own = known[word] = [whole] if whole is not None else [rank[p] for p in merge_pairs(single_bytes(word), lambda x, y: rank.get(x + y))]
                    ids.append(own)
                out.append(_pack(np.array([i for own in ids for i in own], np.int64), np.fromiter(map(len, ids), np.int64, len(ids))))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("key"), pa.array(out, pa.binary())], ["of", "bucket", "ids"])

    def put_in_order(block: pa.Table, words: pa.Table) -> pa.Table:
        inside, per_row, place, bucket = _unpack(block["data"][0].as_py())
        parts = [_unpack(data) for data in words.sort_by([("bucket", "descending")])["ids"].to_pylist()]
        ids, lengths = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in (0, 1))
        first = np.cumsum(lengths) - lengths
        by_number = np.argsort(np.argsort(bucket, kind="stable"))
        sizes = lengths[by_number][place].astype(np.int64)
        out = ids[_ranges(first[by_number][place], sizes)]
        edges = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(per_row)]]
        own = pa.ipc.open_stream(inside).read_all().combine_chunks().to_batches()[0].column(0)
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(out, pa.int32()))
        return pa.Table.from_arrays([own.field(i + 1) for i in range(len(kept))] + [lists], [*kept, "ids"])

    schema = StructType([docs.schema[c] for c in kept]).add("ids", ArrayType(IntegerType()))
    dealt = source.mapInArrow(explode_words, PARCEL).repartition(buckets, "key")
    # Both kinds of parcels come out of one shuffle: a filter that looks at a row's number stays above it,
    # so Spark sees the same shuffle twice and runs it once.
    numbered, is_words = F.monotonically_increasing_id() >= 0, F.col("key") < 0
    words = dealt.where(F.when(numbered, is_words)).sortWithinPartitions("key")
    encoded = words.mapInArrow(encode_words, "of bigint, bucket bigint, ids binary")
    return dealt.where(F.when(numbered, ~is_words)).groupBy("key").cogroup(encoded.groupBy("of")).applyInArrow(put_in_order, schema)


def _rows_of(lists: pa.Array) -> tuple[np.ndarray, list[int]]:
    """The ids of all rows in one array, and where each row's end in it; null rows have none."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lengths)].tolist()


@lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(ranks).items()}


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that ``ids`` stand for: each id's entry in the token table, joined in order.

    The table has one entry for each token of the vocabulary, so every task holds it.  Null ids
    give no bytes.
    """

    @F.arrow_udf("binary")
    def joined(batch: pa.Array) -> pa.Array:
        table = _token_table(ranks)
        values, ends = _rows_of(batch)
        return pa.array((b"".join(map(table.__getitem__, values[a:b].tolist())) for a, b in pairwise(ends)), pa.binary())

    return joined(ids)


def little_endian(ids: Column) -> Column:
    """``ids`` as unsigned 32-bit integers, least byte first: the usual layout of a token file."""

    @F.arrow_udf("binary")
    def packed(batch: pa.Array) -> pa.Array:
        values, ends = _rows_of(batch)
        data = values.astype("<u4").tobytes()
        return pa.array([data[4 * a : 4 * b] for a, b in pairwise(ends)], pa.binary())

    return packed(ids)
