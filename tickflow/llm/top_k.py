"""Exact top-k search by inner product in three phases.

Vectors are cut into slices of their components, and each slice's scores are a list of its own.
First every list names its best entries for a query; their exact sums give the k-th best score so
far, a safe cutoff: a vector that reaches it must reach an even share of it in some slice.  Then
each list sends all entries at or above that share, and the scores missing from the other lists
are filled in.  What never reached its share in any slice cannot be among the k best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import written

#: Vectors and queries that meet in one task.
ROWS_EACH, QUERIES_EACH = 8_192, 4_096
SCALE = 256
ENTRY = "query_id bigint, vec_id bigint, part int, score double"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, v`` of the rows that take part: with an id and a vector of finite numbers.

    Of rows that repeat an id the smallest vector counts.
    """
    v = F.col(vector_col).cast("array<float>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(~odd)
    return fit.groupBy(F.col(id_col).alias("vec_id")).agg(F.min(v).alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, np.floor(SCALE * values.astype(np.float64)).reshape(len(ids), -1)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 2) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best of ``vectors`` for each row of ``queries``.

    Both come from :func:`usable_vectors`.  Components x count as floor(256 x), so scores are whole
    numbers, exact below 2^53.  A query is never its own answer; of equal scores the smaller id
    wins; with fewer than k other vectors all are returned.  Shorter vectors count as filled up
    with zeros.
    """
    rows, asked = written(vectors, "vectors"), written(queries, "queries")
    n, longest = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(1, -(-(longest or 1) // slices))
    groups, crowds = max(1, -(-n // ROWS_EACH)), max(1, -(-asked.count() // QUERIES_EACH))
    group, crowd = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(crowds)).cast("int")
    every_group, every_crowd = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), F.explode(F.sequence(F.lit(0), F.lit(crowds - 1)))
    cell = ["group", "crowd", "part"]

    def sliced(df: DataFrame) -> DataFrame:
        filled = F.concat("v", F.array_repeat(F.lit(0.0).cast("float"), F.lit(width * slices) - F.size("v")))
        parts = F.array(*(F.slice(filled, i * width + 1, width) for i in range(slices)))
        return df.select("*", F.posexplode(parts).alias("part", "w")).drop("v").withColumnRenamed("w", "v")

    there = sliced(rows.select("vec_id", "v", group.alias("group"), every_crowd.alias("crowd"))).withColumn("asks", F.lit(False))
    here = sliced(asked.select("vec_id", "v", every_group.alias("group"), crowd.alias("crowd"))).withColumn("asks", F.lit(True))
    cells = there.unionByName(here).groupBy(*cell)

    def scores(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asks = table["asks"].to_numpy()
        ids, x = _matrix(table.filter(pa.array(~asks)))
        query_ids, q = _matrix(table.filter(pa.array(asks)))
        found = q @ x.T if len(ids) and len(query_ids) else np.zeros((len(query_ids), len(ids)))
        found[query_ids[:, None] == ids[None, :]] = -np.inf
        return query_ids, ids, found

    def entries(table: pa.Table, query_ids: np.ndarray, ids: np.ndarray, found: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.Table:
        part = table["part"][0].as_py() if len(table) else 0
        return pa.table({"query_id": pa.array(query_ids[i], pa.int64()), "vec_id": pa.array(ids[j], pa.int64()), "part": pa.array(np.full(len(i), part), pa.int32()), "score": pa.array(found[i, j], pa.float64())})

    def best_entries(table: pa.Table) -> pa.Table:
        query_ids, ids, found = scores(table)
        few = min(k, len(ids))
        j = np.argpartition(-found, few - 1, axis=1)[:, :few] if few else np.zeros((len(query_ids), 0), int)
        i = np.repeat(np.arange(len(query_ids)), j.shape[1])
        real = np.isfinite(found[i, j.ravel()])
        return entries(table, query_ids, ids, found, i[real], j.ravel()[real])

    def entries_above(table: pa.Table, cutoffs: pa.Table) -> pa.Table:
        query_ids, ids, found = scores(table)
        least = dict(zip(cutoffs["query_id"].to_pylist(), cutoffs["cutoff"].to_pylist(), strict=True))
        shares = np.array([least.get(q, -np.inf) / slices for q in query_ids.tolist()])
        i, j = np.nonzero((found >= shares[:, None]) & np.isfinite(found))
        return entries(table, query_ids, ids, found, i, j)

    def asked_entries(table: pa.Table, pairs: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = _matrix(table.filter(pa.array(~asks)))
        query_ids, q = _matrix(table.filter(pa.array(asks)))
        by_id, by_query = np.argsort(ids), np.argsort(query_ids)
        if not len(pairs):
            none = np.zeros(0, int)
            return entries(table, query_ids, ids, np.zeros((len(query_ids), len(ids))), none, none)
        i = by_query[np.searchsorted(query_ids, pairs["query_id"].to_numpy(), sorter=by_query)]
        j = by_id[np.searchsorted(ids, pairs["vec_id"].to_numpy(), sorter=by_id)]
        found = np.concatenate([np.einsum("nd,nd->n", q[i[a : a + 65_536]], x[j[a : a + 65_536]]) for a in range(0, len(i), 65_536)])
        return pa.table({"query_id": pairs["query_id"], "vec_id": pairs["vec_id"], "part": pairs["part"].cast(pa.int32()), "score": found})

    def with_cells(df: DataFrame, act: Callable) -> DataFrame:
        return cells.cogroup(df.groupBy(*cell)).applyInArrow(act, ENTRY)

    in_cell = [F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.pmod(F.xxhash64("query_id"), F.lit(crowds)).cast("int").alias("crowd")]

    def totals(known: DataFrame) -> DataFrame:
        """Exact scores of all pairs in ``known``: the slices it lacks are looked up."""
        sums = written(known.groupBy("query_id", "vec_id").agg(F.sum("score").alias("score"), F.collect_set("part").alias("parts")), "entries")
        lacking = F.explode(F.array_except(F.array(*map(F.lit, range(slices))), "parts"))
        rest = with_cells(sums.select("query_id", "vec_id", *in_cell, lacking.alias("part")), asked_entries)
        every = sums.select("query_id", "vec_id", "score").unionByName(rest.select("query_id", "vec_id", "score"))
        return every.groupBy("query_id", "vec_id").agg(F.sum("score").alias("score"))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    first = totals(cells.applyInArrow(best_entries, ENTRY))
    cutoffs = first.select("query_id", "score", rank.alias("rank")).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    spread = cutoffs.select("*", F.pmod(F.xxhash64("query_id"), F.lit(crowds)).cast("int").alias("crowd"), every_group.alias("group"))
    spread = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("part"))
    final = totals(with_cells(spread, entries_above))
    return final.select("query_id", rank.alias("rank"), "vec_id", F.col("score").cast("bigint").alias("score")).where(F.col("rank") <= k)
