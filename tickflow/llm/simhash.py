"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Two fingerprints that differ in at most ``d`` of their bits, cut into ``m`` parts, agree in some
part i up to ``t_i`` bits whenever the ``t_i`` add up to ``d - m + 1``.  Bits that vary together
share a part, and each fingerprint spreads its own thresholds so that it looks up the fewest
values and meets the fewest candidates.  All candidates are verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import written

BITS = 64
LOWER_ASCII = bytes(range(256)).lower()
SEED = 42


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of ``text`` as a long: a bit is 1 if over half the shingles' hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer
    words than ``shingle`` has one shingle, all its words; a null text or one without words has
    fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or "", shingle) for t in texts.to_pylist()], pa.int64())

    return of(text)


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How many distinct fingerprints have bits i and j both set, as a matrix; the diagonal counts single bits."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    cells = prints.select("fingerprint").mapInArrow(partial, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 4,096 numbers at any size
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.int64).view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)


def group_bits(counts: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` of even size, each gathered around one bit by correlation."""
    p = np.diag(counts) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(counts / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        size = -(-len(left) // k)
        seed = max(left, key=lambda b: related[b, left].sum())
        group = sorted(left, key=lambda b: (b != seed, -related[seed, b]))[:size]
        groups.append(sorted(group))
        left = [b for b in left if b not in group]
    return groups


def allocate(bits: np.ndarray, groups: list[list[int]], ones: np.ndarray, total: int, distance: int) -> np.ndarray:
    """Each fingerprint's threshold for each part, adding up to ``distance - parts + 1``; -1 skips a part.

    The cost of a threshold is the values to look up and the fingerprints expected at them, from
    how common each bit is.  Dynamic programming over the parts finds the cheapest spread.
    """
    n, budget = len(bits), distance - len(groups) + 1
    choices = range(-1, distance + 1)
    best = np.zeros((n, 1))  # cost by thresholds used so far, each counted from -1
    picks = []
    for group in groups:
        near = np.zeros((n, distance + 1))  # chance that another fingerprint differs in exactly t bits here
        near[:, 0] = 1
        for b in group:
            differs = np.where(bits[:, b] == 1, 1 - ones[b], ones[b])[:, None]
            near = near * (1 - differs) + np.c_[np.zeros(n), near[:, :-1]] * differs
        looked_up = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
        cost = np.c_[np.zeros(n), looked_up + total * np.cumsum(near, axis=1)]
        width = best.shape[1] + distance + 1
        grown, pick = np.full((n, width), np.inf), np.zeros((n, width), np.int64)
        for t in choices:
            at = slice(t + 1, t + 1 + best.shape[1])
            better = best + cost[:, [t + 1]] < grown[:, at]
            grown[:, at] = np.where(better, best + cost[:, [t + 1]], grown[:, at])
            pick[:, at] = np.where(better, t, pick[:, at])
        best = grown
        picks.append(pick)
    thresholds = np.zeros((n, len(groups)), np.int64)
    used = np.full(n, budget + len(groups))
    for i in reversed(range(len(groups))):
        thresholds[:, i] = picks[i][np.arange(n), used]
        used -= thresholds[:, i] + 1
    return thresholds


def near_pairs(prints: DataFrame, distance: int, parts: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints of ``prints`` that differ in 1 to ``distance`` bits.

    Two parts keep the lookups in proportion to the rows at any size: 66 values of 32 bits each
    for distance 3.
    """
    if not 1 <= parts <= distance + 1:
        raise ValueError("parts must be between 1 and distance + 1")
    total = prints.count()
    counts = _bit_counts(prints)
    groups, ones = group_bits(counts, total, parts), np.diag(counts) / max(total, 1)

    def keys(bits: np.ndarray, i: int) -> np.ndarray:
        """The bits of part i as a number, apart from those of other parts."""
        value = (bits[:, groups[i]] << np.arange(len(groups[i]), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return value * np.uint64(parts) + np.uint64(i)

    def batch_of(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(value)], ["key", "fingerprint"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(parts):
                yield batch_of(keys(_bits(values), i), values)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            bits = _bits(values)
            thresholds = allocate(bits, groups, ones, total, distance)
            for i, group in enumerate(groups):
                for flips in range(distance + 1):
                    within = thresholds[:, i] >= flips
                    if not within.any():
                        continue
                    for places in combinations(range(len(group)), flips):
                        near = bits[within]
                        flipped = [group[p] for p in places]
                        near[:, flipped] ^= np.uint64(1)
                        yield batch_of(keys(near, i), values[within])

    found = prints.select("fingerprint")
    schema = "key bigint, fingerprint bigint"
    a = found.mapInArrow(probe, schema).select("key", F.col("fingerprint").alias("a"))
    b = found.mapInArrow(index, schema).select("key", F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), named by its smallest node.

    Each round ties every node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller; rounds grow with the logarithm of the nodes.  A node with very many
    neighbours is one key of a sum and a join, which Spark pre-aggregates and splits.
    """
    links = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        links = written(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == state:
            roots = links.select("v").distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                roots.select(F.col("v").alias("node"), F.col("v").alias("component"))
            )
        state = now


def _grouped(docs: DataFrame, shingle: int, distance: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, version, fingerprint, component, component_id`` for every row.

    ``version`` is a hash of the text, which tells rows with the same id apart; ``component`` is a
    fingerprint that names the group, and ``component_id`` its smallest id.
    """
    text = F.col(text_col)
    prints = written(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), simhash(text, shingle).alias("fingerprint")), "simhash")
    firsts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = components(near_pairs(firsts, distance))
    named = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = written(named, "simhash-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.select("fingerprint", "component").join(smallest, "component"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: groups of documents linked by fingerprints.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and belong
    together when a chain of links joins them; the component is named by its smallest id.  Equal
    fingerprints meet once, so copies cost nothing beyond their own row.  Null, empty and wordless
    texts share fingerprint 0.  A row without an id keeps its component; repeated rows stay.
    An empty table gives an empty result.
    """
    return _grouped(docs, shingle, distance, id_col, text_col).select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Rows that share an id but not a group all stay.  Rows without an id can't be named, so all stay.
    """
    groups = _grouped(docs, shingle, distance, "doc_id", "text").where("doc_id = component_id")
    kept = groups.groupBy("component", "doc_id").agg(F.min("version").alias("_version")).select("doc_id", "_version")
    named = docs.where("doc_id IS NOT NULL").withColumn("_version", F.xxhash64("text"))
    one_each = named.join(kept, ["doc_id", "_version"], "left_semi").dropDuplicates(["doc_id", "_version"])
    return one_each.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
