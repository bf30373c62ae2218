"""Mixing of sources to target weights by budgets that flow down a tree.

The levels of the tree are columns, such as domain, language and source. A token budget is
divided among the children of each node by their weights. What a child can't use, because its
documents run out, goes to its siblings by their weights, and only what a whole branch can't use
reaches other branches. Each leaf then takes whole epochs of its documents and, for the rest of its
budget, the documents that come first in the seeded order of the next epoch.

Only sums by leaf, and by part of a leaf, are shuffled. The order within a leaf is needed in the one part
where its budget ends, so a source with a third of all documents is never sorted as a whole.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Documents of a part of a leaf, on average.
PART = 20_000
#: Rows of a table of leaves that is sent to all tasks, at most; a larger one is joined by a shuffle.
SENT = 100_000


def _share(nodes: DataFrame, parent: Column) -> DataFrame:
    """Divide each parent's budget (given) among its nodes by weight, up to what each can take (room)."""
    ratio = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf"))
    siblings = Window.partitionBy(parent)
    rising = siblings.orderBy("ratio", "path")
    earlier = F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    # The budget for each unit of weight, once all nodes that fill up earlier have taken their room.
    nodes = nodes.withColumn("ratio", ratio).withColumn("unit", F.when(weights > 0, (F.col("given") - earlier) / weights).otherwise(0.0))
    level = F.max(F.when(F.col("ratio") > F.col("unit"), F.col("unit"))).over(siblings)
    budget = F.when(F.col("ratio") <= F.col("unit"), F.col("room")).otherwise(F.greatest(F.col("weight") * level, F.lit(0.0)))
    return nodes.select("path", budget.alias("given"))


def leaf_budgets(leaves: DataFrame, budget: float, levels: int, weights: Mapping[int, Mapping[str, float]], epochs: int) -> DataFrame:
    """Give every leaf (path: array of names, tokens) its budget. weights: by level, from 0, and name; 1 if not named."""
    above = None
    for level in range(levels):
        named = weights.get(level, {})
        weight = F.coalesce(F.create_map(*[F.lit(x) for pair in named.items() for x in pair])[F.col("path")[level]], F.lit(1.0)) if named else F.lit(1.0)
        nodes = leaves.groupBy(F.slice("path", 1, level + 1).alias("path")).agg((F.sum("tokens") * float(epochs)).alias("room")).withColumn("weight", weight.cast("double"))
        parent = F.slice("path", 1, level)
        nodes = nodes.withColumn("given", F.lit(float(budget))) if above is None else nodes.withColumn("parent", parent).join(above.toDF("parent", "given"), "parent").drop("parent")
        above = _share(nodes, parent if level else F.lit(0))
    return above


def mix_sources(documents: DataFrame, levels: list[Column | str], budget: float, weights: Mapping[int, Mapping[str, float]] | None = None, epochs: int = 1, seed: int = 0, tokens: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Choose documents so that each branch of the tree gets its share of a budget.

    levels: columns from the root down; null counts as an empty name. budget: a share of all tokens, or
    above 1 their number. epochs: how often a document may be taken, at most. tokens: a document's
    size, by default its words. Returns the documents' columns and epoch (int, from 1), which replaces
    a column of that name, with a row for each time a document is taken. Rows with equal ids are taken
    together. Leaves without any tokens give nothing.
    """
    checkpoint_root(documents.sparkSession)
    kept = [c for c in documents.columns if c != "epoch"]
    size = tokens if tokens is not None else F.regexp_count(F.col(text_column), F.lit(r"[^ \t-\r]+"))
    path = F.array(*[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in levels])
    rows = documents.select(F.col(id_column).alias("id"), path.alias("path"), F.coalesce(size, F.lit(0)).cast("double").alias("tokens")).checkpoint()
    leaves = rows.groupBy("path").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaf_budgets(leaves, budget * total if budget <= 1 else budget, len(levels), weights or {}, epochs)
    whole = F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int")
    plan = leaves.where("tokens > 0").join(budgets, "path").select("path", whole.alias("whole"), (F.col("given") - whole * F.col("tokens")).alias("rest"), F.ceil(F.col("n") / PART).alias("parts")).checkpoint()

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if table.count() <= SENT else table

    order = F.xxhash64("id", F.lit(seed), "whole")
    part = F.pmod(order, F.col("parts"))
    placed = rows.join(sized(plan), "path").withColumn("order", order).withColumn("part", part)
    sums = placed.groupBy("path", "part", "rest").agg(F.sum("tokens").alias("tokens"))
    until = F.sum("tokens").over(Window.partitionBy("path").orderBy("part"))
    # The part in which the budget ends, and what is left for it.
    last = sums.withColumn("until", until).where("until > rest").groupBy("path").agg(F.min_by(F.struct("part", (F.col("rest") - F.col("until") + F.col("tokens")).alias("left")), "part").alias("last")).select("path", "last.*").checkpoint()
    ends = placed.select("path", "part", "order", "tokens").join(sized(last), ["path", "part"])
    so_far = F.sum("tokens").over(Window.partitionBy("path").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    edge = ends.withColumn("so_far", so_far).where("so_far <= left").groupBy("path").agg(F.max("order").alias("edge"))
    plan = plan.join(last.select("path", F.col("part").alias("last")), "path", "left").join(edge, "path", "left").checkpoint()

    chosen = documents.select(F.struct(*kept).alias("doc"), F.col(id_column).alias("id"), path.alias("path")).join(sized(plan), "path")
    more = F.col("last").isNull() | (part < F.col("last")) | ((part == F.col("last")) & (order <= F.col("edge")))
    times = F.col("whole") + F.when(more & (F.col("rest") > 0), 1).otherwise(0)
    return chosen.withColumn("times", times).where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("epoch")).select(*[F.col("doc")[c].alias(c) for c in kept], "epoch")
