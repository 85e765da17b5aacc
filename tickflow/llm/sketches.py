"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``k`` smallest hashes of a set are a fair sample of it.  Of two texts they estimate how much
they share, how much of one is in the other, and how many different shingles each has; those of
two parts merge into those of the whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.pretokens import span_hashes

SHINGLE_WORDS = 5
SIZE = 128
#: Most places at which a table is cut for reading documents in order of their id.
MOST_CUTS = 10_000


def sketch_of(text: str, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes, ascending; all, if there are fewer.

    A text with fewer words than a shingle has one shingle, all its words; one without words none.
    """
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = span_hashes(line, starts[:n], ends[min(SHINGLE_WORDS, len(words)) - 1 :])
    if len(hashes) > 8 * size:
        few = np.unique(hashes[hashes <= np.partition(hashes, 4 * size)[4 * size]])
        if len(few) >= size:
            return few[:size]
    return np.unique(hashes)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two parts together; no shingle may cross from one to the other."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of both texts' shingles that both have; 1 for two texts without words."""
    both = np.union1d(a, b)[:size]
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint(text: Column) -> Column:
    """The sketch of ``text`` as base64 of its hashes, least byte first.  Equal texts have equal
    fingerprints; a null text counts as an empty one."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(sketch_of(t or "")) for t in texts.to_pylist()], pa.string())

    return of(text)


def with_next_text(docs: DataFrame, rows_each: int = 2_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``next_text``: that of the row with the next id; after the last comes the first.

    The table is cut into ranges of ids that are read side by side.  The first row of a range also
    goes, as a copy, to the end of the range before.  Of rows with the same id the smaller text
    comes first; rows without an id come before all others.
    """
    n = docs.count()
    steps = min(MOST_CUTS, max(1, n // rows_each))
    shares = [i / steps for i in range(steps)]
    found = docs.agg(F.percentile_approx(id_col, shares, 100 * steps)).first()[0] or [0]
    cuts = np.unique(np.array([docs.agg(F.min(id_col)).first()[0] or 0, *found[1:]], np.int64))

    @F.arrow_udf("array<int>")
    def ranges(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(int(cuts[0]) - 1).to_numpy()
        own = np.maximum(np.searchsorted(cuts, values, "right") - 1, 0)
        return pa.array([[r, (r - 1) % len(cuts)] if v == cuts[r] else [r] for r, v in zip(own.tolist(), values.tolist(), strict=True)], pa.list_(pa.int32()))

    placed = docs.select("*", F.posexplode(ranges(F.col(id_col))).alias("_copy", "_range"))
    order = Window.partitionBy("_range").orderBy("_copy", id_col, text_col)
    return placed.select("*", F.lead(F.coalesce(text_col, F.lit(""))).over(order).alias("next_text")).where("_copy = 0").drop("_copy", "_range")


def compare_with_edit(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the fingerprints of each text and of an edited copy, and how alike they are.

    The edited text has its last quarter of code points replaced by the start of the next
    document: ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and, against
    the next document itself, ``near_next``.  It shows how far a fingerprint tells a changed copy
    from another document.
    """

    @F.arrow_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compared(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        before, ready = None, np.zeros(0, np.uint64)  # the next text is mostly the following row's own
        for columns in batches:
            rows = []
            for text, edited, after in zip(*(c.to_pylist() for c in columns), strict=True):
                a, b = ready if text == before else sketch_of(text), sketch_of(edited)
                before, ready = after, sketch_of(after)
                rows.append((to_text(a), to_text(b), resemblance(a, b), resemblance(a, ready)))
            values = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    quarter = F.floor(F.length(text) / 4).cast("int")
    edited = F.concat(F.left(text, F.length(text) - quarter), F.left("next_text", quarter))
    pairs = with_next_text(docs, text_col=text_col).withColumn("edited_text", edited)
    return pairs.withColumn("_c", compared(text, "edited_text", "next_text")).select(*docs.columns, "edited_text", "_c.*")
