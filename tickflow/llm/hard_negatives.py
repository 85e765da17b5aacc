"""Hard negatives by angular triangle filtering.

The angle between two vectors differs from their angles to a third one by no more than the triangle
inequality allows.  Every vector's angles to a few reference directions are worked out once.  For
an anchor they bound the cosine with every other vector, and with the norms its score, so only
vectors whose bounds overlap the wanted scores are scored in whole numbers.

Rows meet anchors in blocks of bounded size.  Each block sends only its best rows of every anchor
on, so the largest group of equal labels is no more work for one task than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import written

#: Rows and anchors that meet in one task, and directions that angles are stored to.
ROWS_EACH, ANCHORS_EACH, DIRECTIONS = 32_768, 1_024, 8
SCALE = 256
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def labelled_vectors(vectors: DataFrame, label: Column, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, label, v`` of the rows that take part: with an id, a label and a vector of finite numbers.

    Components x become floor(256 x).  Of rows that repeat an id the smallest vector and label count.
    """
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own = F.struct(F.transform(v, lambda x: F.floor(x * SCALE).cast("double")).alias("v"), label.cast("bigint").alias("label"))
    fit = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & label.isNotNull()).where(~odd)
    return fit.groupBy(F.col(id_col).cast("bigint").alias("vec_id")).agg(F.min(own).alias("o")).select("vec_id", "o.label", "o.v")


def _matrix(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = values.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def directions(vectors: DataFrame, width: int, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors to store angles to: the means of ``count`` groups of labels, which point to where rows gather."""
    group = F.pmod("label", F.lit(count)).cast("int").alias("g")

    def sums(batches):
        total = np.zeros((count, width))
        for batch in batches:
            np.add.at(total, batch.column("g").to_numpy(), _matrix(pa.chunked_array([batch.column("v")]), width))
        at, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(place), pa.array(total[at, place])], ["g", "i", "x"])

    parts = vectors.select(group, "v").mapInArrow(sums, "g bigint, i bigint, x double").groupBy("g", "i").agg(F.sum("x").alias("x"))
    found = np.zeros((count, width))
    for g, i, x in parts.collect():  # one number for each direction and component
        found[g, i] = x
    norms = np.linalg.norm(found, axis=1, keepdims=True)
    return found[norms[:, 0] > 0] / norms[norms[:, 0] > 0]


def with_angles(vectors: DataFrame, width: int, to: np.ndarray) -> DataFrame:
    """``vectors`` with their norm and their angles to the directions ``to``; a zero vector is at right angles to all."""

    def add(batches):
        for batch in batches:
            x = _matrix(pa.chunked_array([batch.column("v")]), width)
            norm = np.linalg.norm(x, axis=1)
            angles = np.arccos(np.clip(x @ to.T / np.maximum(norm, 1e-300)[:, None], -1, 1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(to)).cast(pa.list_(pa.float64())) if len(to) else pa.array([[]] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists], [*batch.schema.names, "norm", "angles"])

    return vectors.mapInArrow(add, "vec_id bigint, label bigint, v array<double>, norm double, angles array<double>")


class _Rows:
    """The rows of a block, each direction's angles in order."""

    def __init__(self, table: pa.Table, width: int, directions_: int):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.x, self.norm = _matrix(table["v"], width), table["norm"].to_numpy()
        self.angles = _matrix(table["angles"], directions_)
        self.order = np.argsort(self.angles, axis=0)
        self.sorted = np.take_along_axis(self.angles, self.order, axis=0)
        self.longest = self.norm.max(initial=0.0)

    def overlapping(self, norm: float, angles: np.ndarray, least: float, most: float = np.inf) -> np.ndarray:
        """Rows whose score with a vector of this norm and these angles may lie between ``least`` and ``most``.

        Bounds are widened by more than floating-point rounding can move them.
        """
        at = np.arange(len(self.ids))
        reach = norm * self.longest
        if least > 0 and len(angles):
            if least > reach * (1 + 1e-9) + 1:
                return at[:0]
            # A score this high needs a small angle, so angles to any direction differ little: take the narrowest window.
            widest = np.arccos(np.clip((least - 1) / max(reach, 1e-300) - 1e-9, -1, 1)) + 1e-7
            lows = [np.searchsorted(self.sorted[:, i], a - widest) for i, a in enumerate(angles)]
            highs = [np.searchsorted(self.sorted[:, i], a + widest, side="right") for i, a in enumerate(angles)]
            i = int(np.argmin(np.subtract(highs, lows)))
            at = self.order[lows[i] : highs[i], i]
        if not len(angles):
            return at
        own = self.angles[at]
        nearest = np.abs(own - angles).max(axis=1)
        farthest = np.minimum(own + angles, 2 * np.pi - own - angles).min(axis=1)
        size = norm * self.norm[at]
        high, low = size * np.cos(np.maximum(nearest - 1e-7, 0)), size * np.cos(np.minimum(farthest + 1e-7, np.pi))
        slack = 1 + 1e-9 * size
        return at[(high + slack >= least) & (low - slack <= most)]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, of equal ones those with the smaller ids, in that order."""
    if len(scores) > 4 * k:
        cut = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels that score clearly less.

    Both tables come from :func:`labelled_vectors`; scores are inner products, exact below 2^53.  An anchor's
    positives are the ``positives`` best other rows of its label.  A negative's score lies between ``least`` and
    ``most`` percent of the positive's; the ``negatives`` best are returned.  Of equal scores the smaller id
    comes first; with fewer rows all are returned.
    """
    rows = written(vectors, "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = width or 1
    to = directions(rows, width)
    rows, asked = written(with_angles(rows, width, to), "angles"), written(with_angles(written(anchors, "anchors"), width, to), "anchor-angles")
    groups, crowds = max(1, -(-n // ROWS_EACH)), max(1, -(-asked.count() // ANCHORS_EACH))

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    there = rows.select(dealt(groups).alias("group"), every(crowds).alias("crowd"), "*")

    def asking(of: DataFrame) -> DataFrame:
        return of.select(every(groups).alias("in_group"), dealt(crowds).alias("in_crowd"), "*")

    def table_of(found: list[tuple]) -> pa.Table:
        columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found, strict=True) if found else [()] * 5)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    def best_of_label(block: pa.Table, ask: pa.Table) -> pa.Table:
        found = []
        for label in set(ask["label"].to_pylist()) if block.num_rows else ():
            own = _Rows(block.filter(pc.equal(block["label"], label)), width, len(to))
            mine = ask.filter(pc.equal(ask["label"], label))
            ids, q, norms, angles = mine["vec_id"].to_numpy(), _matrix(mine["v"], width), mine["norm"].to_numpy(), _matrix(mine["angles"], len(to))
            for i in range(len(ids) if len(own.ids) else 0):
                near = np.argpartition(np.abs(own.angles - angles[i]).max(axis=1, initial=0), min(64, len(own.ids) - 1))[:64]
                seen = own.x[near[own.ids[near] != ids[i]]] @ q[i]
                cut = np.partition(seen, -positives)[-positives] if len(seen) >= positives else -np.inf
                at = own.overlapping(norms[i], angles[i], cut)
                at = at[own.ids[at] != ids[i]]
                scores = own.x[at] @ q[i]
                best = _first(scores, own.ids[at], positives)
                one = np.full(len(best), ids[i])
                found.append((one, one, 0 * one, own.ids[at][best], scores[best]))
        return table_of(found)

    def best_in_windows(block: pa.Table, ask: pa.Table) -> pa.Table:
        found = []
        if block.num_rows:
            own = _Rows(block, width, len(to))
            q, angles = _matrix(ask["v"], width), _matrix(ask["angles"], len(to))
            for i, (anchor, label, norm, wanted) in enumerate(zip(*(ask[c].to_pylist() for c in ("vec_id", "label", "norm", "wanted")), strict=True)):
                wanted = [(p["id"], p["score"]) for p in wanted if least * p["score"] <= most * p["score"]]
                if not wanted:
                    continue
                low, high = min(s for _, s in wanted) * least / 100, max(s for _, s in wanted) * most / 100
                at = own.overlapping(norm, angles[i], low, high)
                at = at[(own.labels[at] != label) & (own.ids[at] != anchor)]
                scores = own.x[at] @ q[i]
                for positive, score in wanted:
                    fit = np.flatnonzero((least * score <= 100 * scores) & (100 * scores <= most * score))
                    best = fit[_first(scores[fit], own.ids[at[fit]], negatives)]
                    one = np.ones(len(best), np.int64)
                    found.append((anchor * one, positive * one, score * one, own.ids[at][best], scores[best]))
        return table_of(found)

    def meet(ask: DataFrame, act) -> DataFrame:
        return there.groupBy("group", "crowd").cogroup(asking(ask).groupBy("in_group", "in_crowd")).applyInArrow(act, FOUND)

    by_score = [F.desc("score"), F.col("vec_id")]
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    chosen = meet(asked, best_of_label).withColumn("place", place).where(F.col("place") <= positives)
    wanted = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("wanted"))
    windows = written(asked.join(wanted, "vec_id"), "windows")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))
    ranked = meet(windows, best_in_windows).withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
