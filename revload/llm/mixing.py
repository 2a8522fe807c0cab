"""Mixing sources to target weights by hierarchical token budgets.

Weights are spread down a tree of columns (say domain, language, source). A
node that cannot fill its share hands the shortage to its siblings in
proportion to their weights; only what all of them together cannot take leaves
the family for the nodes above. Each leaf then reads its budget from seeded
epochs: whole passes over its documents, then a prefix of one more pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.common import sized
from revload.sources.layers import cut_lineage

#: Order keys are grouped by their leading bits, so that no task sorts a whole leaf.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """White-space separated words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _matched(left: Sequence[str], right: Sequence[str]) -> Column:
    """Equality of two lists of columns in which nulls are equal."""
    return F.expr(" AND ".join(f"{a} <=> {b}" for a, b in zip(left, right)))


def _weight(name: Column, weights: Mapping[str, float] | None, tokens: Column, flattening: float) -> Column:
    if weights is None:
        return F.pow(tokens.cast("double"), F.lit(flattening))
    value = F.lit(0.0)
    for key, weight in weights.items():
        value = F.when(name == key, F.lit(float(weight))).otherwise(value)
    return value


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """``nodes`` with ``given``: each family's ``budget`` split by ``weight``, none above ``capacity``.

    The level at which the budget is used up is found in closed form: in the order
    of capacity per weight, the nodes that fill up come first, and the level is the
    largest of (budget - capacities before) / (weights from here on).
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    filling = family.orderBy("per_weight", "node")
    able = nodes.where("weight > 0 and capacity > 0").withColumn("per_weight", F.expr("capacity / weight"))
    level = ((F.col("budget") - F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (able.withColumn("level", level)
            .withColumn("given", F.least("capacity", F.col("weight") * F.max("level").over(family)))
            .drop("per_weight", "level"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float] | None], budget_share: float = 1.0,
                 max_epochs: int = 4, flattening: float = 0.7) -> DataFrame:
    """The tokens ``given`` to each leaf, a row of ``leaves`` (a column per level, and ``tokens``).

    ``weights`` maps each level, from the root down, to the weights of its names;
    unlisted names get nothing. None weighs a level's nodes by tokens ** ``flattening``.
    """
    levels = list(weights)
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * float(budget_share)
    # What lies below names without weight can't be used; it is no capacity for any node above.
    for level in levels:
        if weights[level] is not None:
            leaves = leaves.where(_weight(F.col(level), weights[level], F.col("tokens"), flattening) > 0)
    given: DataFrame | None = None
    for depth, level in enumerate(levels):
        path, parents = levels[:depth + 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.select(*path, "tokens", F.col(level).alias("node"),
                             (F.col("tokens") * float(max_epochs)).alias("capacity"),
                             _weight(F.col(level), weights[level], F.col("tokens"), flattening).alias("weight"))
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(total))
        else:
            above = given.select(*[F.col(p).alias(f"above_{p}") for p in parents], F.col("given").alias("budget"))
            nodes = nodes.join(sized(above), _matched(parents, [f"above_{p}" for p in parents]))
            nodes = nodes.drop(*[f"above_{p}" for p in parents])
        given = cut_lineage(share_out(nodes, parents).select(*path, "tokens", "given"))
    return given


def mix_to_weights(docs: DataFrame, tree: Mapping[str, tuple[Column, Mapping[str, float] | None]],
                   budget_share: float = 1.0, max_epochs: int = 4, flattening: float = 0.7, seed: int = 5,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents of the mix: ``docs`` with the tree's columns, ``tokens`` and ``epoch``.

    ``tree`` maps level names, from the root down, to an expression over ``docs``
    and the weights of its values (see ``leaf_budgets``). The mix holds
    ``budget_share`` times the corpus's tokens, as far as ``max_epochs`` passes
    over any document allow. A document appears once for every epoch that selects
    it. A null name is a name of its own, weighted only where weights are by size.
    Documents without words cost nothing and go with their leaf; a leaf without any
    words is left out. Rows equal in ``key`` and text are selected together.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    levels = list(tree)
    seen = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[tree[level][0].cast("string").alias(level) for level in levels],
                       word_count(docs[text]).alias("tokens"), F.xxhash64(docs[key], docs[text]).alias("ident"))
    digest = cut_lineage(seen.select(*levels, "tokens", "ident"))
    leaves = cut_lineage(digest.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, {level: tree[level][1] for level in levels}, budget_share, max_epochs, flattening)

    names = [f"leaf_{level}" for level in levels]
    epochs = budgets.select(*[F.col(level).alias(n) for level, n in zip(levels, names)],
                            F.floor(F.col("given") / F.col("tokens")).alias("whole"),
                            (F.col("given") % F.col("tokens")).alias("rest"))
    order = F.xxhash64(F.lit(seed), "whole", "ident")
    placed = (digest.join(sized(epochs), _matched(levels, names))
              .select(*names, "whole", "rest", "tokens", order.alias("place"))
              .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS)))

    # The prefix ends where its tokens would pass the rest: first the bucket, then the place in it.
    leaf = Window.partitionBy(*names)
    so_far = F.coalesce(F.sum("tokens").over(leaf.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The sums are stored first, or Spark would bring all rows of a leaf to the task of its window.
    sums = cut_lineage(placed.groupBy(*names, "rest", "bucket").agg(F.sum("tokens").alias("tokens")))
    last = (sums
            .withColumn("before", so_far)
            .where("before <= rest and before + tokens > rest")
            .select(*[F.col(n).alias(f"last_{n}") for n in names], F.col("bucket").alias("last_bucket"), "before"))
    within = leaf.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (placed.join(sized(last), _matched([*names, "bucket"], [*[f"last_{n}" for n in names], "last_bucket"]))
            .withColumn("reached", F.col("before") + F.sum("tokens").over(within))
            .where("reached > rest").groupBy(*names, "whole").agg(F.min("place").alias("end")))
    ends = sized(cut_lineage(ends))

    result = [c for c in docs.columns if c.lower() not in {*(x.lower() for x in levels), "tokens", "epoch"}]
    new = [level for level in levels if level.lower() not in {c.lower() for c in result}]
    return (seen.join(ends, _matched(levels, names))
            .withColumn("copies", F.col("whole") + F.when(order < F.col("end"), 1).otherwise(0))
            .where("copies > 0")
            .select(*[F.col(f"row.`{c}`") for c in result], *new, "tokens",
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch")))
