"""Mix sources to target weights: budgets down a tree of domain, language and source.

The total is shared out from the root: at every node the children get tokens by their weights.  A
child that can't use its share keeps what it can, and its siblings take the rest by their weights;
only what they all can't use goes back up.  Each leaf then takes documents in a seeded order until
its budget is full, going round again, in a new order, where it must repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import written

#: Each leaf's documents are dealt into so many parts of its order; only the part where the budget ends is read row by row.
ORDER_PARTS = 4_096


def weight_by(column: str, weights: dict[str, float], other: float = 1.0) -> Column:
    """The target weight of a value of ``column``; ``other`` for those not named."""
    found = F.lit(other)
    for value, weight in weights.items():
        found = F.when(F.col(column) == value, F.lit(float(weight))).otherwise(found)
    return found


def share_out(leaves: DataFrame, levels: list[str], total: float) -> DataFrame:
    """``leaves`` with ``budget``, of ``total`` in all.

    ``leaves`` has one row for each leaf: the ``levels`` from the root down, a weight for each
    (``weight_<level>``) and ``supply``, the most it can give.  No budget is above its supply; the
    total is reached unless all supplies together are smaller.  Siblings of weight 0 get nothing.
    """
    usable = F.col("supply")
    for level in levels:
        usable = F.when(F.col(f"weight_{level}") > 0, usable).otherwise(0.0)
    shares = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(F.max(f"weight_{level}").alias("w"), F.sum(usable).alias("most"))
        nodes = nodes.withColumn("given", F.lit(float(total))) if shares is None else nodes.join(shares.withColumnRenamed("budget", "given"), levels[: depth - 1])
        # Children fill up in this order.  What is left for each unit of weight rises until the first
        # child that doesn't fill up, and falls after it: the peak is the rate for all.
        nodes = nodes.withColumn("full_at", F.when(F.col("w") > 0, F.col("most") / F.col("w")).otherwise(0.0))
        siblings = Window.partitionBy(*levels[: depth - 1])
        order = siblings.orderBy("full_at", level)
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        rest = F.greatest(F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.lit(0.0))
        weight = F.sum("w").over(after)
        nodes = nodes.withColumn("rate", F.when(weight > 0, rest / weight).otherwise(0.0))
        shares = nodes.select(*levels[:depth], F.least("most", F.max("rate").over(siblings) * F.col("w")).alias("budget"))
    return leaves.join(shares, levels)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    total: float | None = None,
    most_epochs: int = 4,
    seed: int = 42,
    tokens: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with ``epoch`` from 0: a row may come once in each.

    ``levels`` names the tree from the root down, each level with the column it comes from (null is
    a value of its own); ``weights`` gives target weights by level and value, 1 where none is given.
    ``total`` is the budget in ``tokens``, by default as many as the corpus has; ``tokens`` is a
    row's size, by default its words.  No row is taken more than ``most_epochs`` times.  A leaf takes
    rows while they fit, so it stays within its budget by less than one document.  Rows without
    words are never taken; repeated rows are taken or left together.  An ``epoch`` that ``docs``
    already has is replaced.
    """
    names = list(levels)
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.size(F.array_remove(F.split(F.translate(text, "\n\t\r", "   "), " "), "")) if tokens is None else tokens
    tree = F.struct(*(F.coalesce(column.cast("string"), F.lit("(none)")).alias(name) for name, column in levels.items()))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), tree.alias("leaf"), size.cast("double").alias("tokens")).where("tokens > 0")
    sizes = written(keyed, "sizes")

    supply = sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    leaves = written(supply, "leaves")
    every = leaves.select("leaf.*", (F.col("tokens") * most_epochs).alias("supply"), "tokens")
    every = every.select("*", *(weight_by(name, weights.get(name, {})).alias(f"weight_{name}") for name in names))
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = share_out(every, names, total).select(F.struct(*names).alias("leaf"), F.floor(F.col("budget") / F.col("tokens") + 1e-12).cast("int").alias("whole"), "budget", "tokens")
    budgets = written(budgets.select("leaf", "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")), "budgets")

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, "doc_id", "version")

    part = F.shiftrightunsigned(F.col("place"), 52)  # ORDER_PARTS parts
    last = sizes.join(budgets, "leaf").where("rest > 0").select("leaf", "rest", "tokens", place(F.col("whole")).alias("place")).select("*", part.alias("part"))
    sums = last.groupBy("leaf", "part").agg(F.sum("tokens").alias("sum"), F.max("rest").alias("rest"))
    through = F.sum("sum").over(Window.partitionBy("leaf").orderBy("part"))
    ends = sums.select("*", through.alias("through")).where("through > rest").groupBy("leaf").agg(F.min(F.struct("part", "through", "sum")).alias("end"))
    ends = written(ends.select("leaf", "end.part", (F.col("end.through") - F.col("end.sum")).alias("before")), "ends")
    edge = last.join(ends, ["leaf", "part"])
    unsigned = F.shiftrightunsigned("place", 1)
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy(unsigned))
    stop = edge.select("leaf", "rest", unsigned.alias("at"), running.alias("sum")).where("sum > rest").groupBy("leaf").agg(F.min("at").alias("stop"))
    plan = written(budgets.join(stop, "leaf", "left"), "mixture")

    taken = docs.withColumns({"_leaf": tree, "_version": F.xxhash64("text"), "_tokens": size}).where("_tokens > 0").join(plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns)), "_leaf")
    at = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_whole"), "doc_id", "_version"), 1)
    more = (F.col("_rest") > 0) & (F.col("_stop").isNull() | (at < F.col("_stop")))
    epochs = F.col("_whole") + more.cast("int")
    return taken.where(epochs > 0).select(*(c for c in docs.columns if c != "epoch"), F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch"))
