"""Mixing sources to target weights by budgets that flow down a tree.

The tree's levels are columns, such as domain, language and source. Each node shares its budget of
words among its children by weight. A child that can't use its share leaves the rest to its
siblings; only what a whole subtree can't use goes to the subtree's siblings. Each leaf then takes
documents in a seeded order, epoch by epoch, until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.llm.tables import SPACES, join_null_safe, small_or_shuffled
from seasoncast.session import cut_lineage

SLICES = 4096


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^" + SPACES[1:]))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Budget of each leaf; ``leaves`` has the ``levels`` and ``words``, what the leaf holds.

    ``weights`` gives values of a level their weight among siblings; others weigh 1, and a
    weight of 0 leaves a branch out.
    """
    leaves = leaves.withColumn("room", F.col("words") * F.lit(float(max_epochs)))
    for level in levels:
        weight = F.lit(1.0)
        for value, number in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(number))).otherwise(weight)
        leaves = leaves.withColumn(f"_weight_{level}", weight)
        leaves = leaves.withColumn("room", F.when(F.col(f"_weight_{level}") > 0, F.col("room")).otherwise(0.0))
    nodes = None
    for depth, level in enumerate(levels, 1):
        above, path = levels[:depth - 1], levels[:depth]
        children = leaves.groupBy(path).agg(F.sum("room").alias("room"), F.first(f"_weight_{level}").alias("weight"))
        if above:
            children = join_null_safe(children, nodes, above)
        else:
            children = children.withColumn("budget", F.lit(float(budget)))
        # In the order of room per unit of weight, children are full up to the first whose room
        # exceeds its share of what is left; that one's rate holds for all after it.
        group = Window.partitionBy(*(above or [F.lit(0)]))
        order = group.orderBy(F.try_divide("room", "weight").asc_nulls_first(), *path)
        used = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1))
        shares = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = (children.withColumn("rate", F.try_divide(F.col("budget") - F.coalesce(used, F.lit(0.0)), shares))
                    .withColumn("full", (F.col("weight") == 0) | (F.col("room") <= F.col("rate") * F.col("weight"))))
        rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(group)
        nodes = children.select(*path, F.when(F.col("full"), F.col("room")).otherwise(rate * F.col("weight")).alias("budget"))
    return nodes


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float = 1.0,
                max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Documents drawn so that the words of each branch follow its weight.

    The whole budget is ``share`` of the words in ``docs``. A leaf whose budget exceeds its
    words repeats its documents, at most ``max_epochs`` times. The last epoch takes the longest
    prefix of a seeded order that stays within the budget, so a leaf falls short by less than
    one document. Returns the rows with all their columns and ``epoch``, from 0. A null counts
    as a value of its level; a null or empty text has no words. Rows that share a doc_id, or
    have none, are drawn together.
    """
    if "epoch" in docs.columns:
        raise ValueError("docs already has a column named epoch")
    sizes = cut_lineage(docs.select("doc_id", *levels, count_words(F.col("text")).cast("long").alias("words")))
    leaves = cut_lineage(sizes.groupBy(levels).agg(F.sum("words").alias("words")))
    total = leaves.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, levels, weights, share * total, max_epochs)
    # Sums of doubles may miss a whole epoch by a hair.
    epochs = F.floor(F.coalesce(F.try_divide("budget", "words"), F.lit(0.0)) + 1e-9).cast("int")
    plan = cut_lineage(join_null_safe(leaves, budgets, levels).withColumn("_epochs", epochs).select(
        *levels, "_epochs", F.greatest(F.lit(0.0), F.col("budget") - F.col("_epochs") * F.col("words")).alias("_rest")))

    def with_plan(rows: DataFrame, table: DataFrame) -> DataFrame:
        return join_null_safe(rows, small_or_shuffled(table), levels).withColumn("_order", F.xxhash64("doc_id", F.lit(seed), "_epochs"))

    # Where each leaf's prefix ends: first among slices of the order, then among one slice's documents.
    ordered = with_plan(sizes, plan).withColumn("_slice", F.shiftright("_order", 65 - SLICES.bit_length()))
    through = F.sum("words").over(Window.partitionBy(levels).orderBy("_slice"))
    slices = ordered.groupBy(*levels, "_rest", "_slice").agg(F.sum("words").alias("words")).withColumn("through", through)
    cuts = slices.where("through > _rest").groupBy(levels).agg(
        F.min(F.struct("_slice", (F.col("through") - F.col("words")).alias("before"))).alias("cut"))
    reached = F.col("cut.before") + F.sum("words").over(Window.partitionBy(levels).orderBy("_order"))
    ends = (join_null_safe(ordered, small_or_shuffled(cuts), levels).where("_slice = cut._slice")
            .withColumn("reached", reached).where("reached > _rest").groupBy(levels).agg(F.min("_order").alias("_end")))
    plan = cut_lineage(join_null_safe(plan.drop("_rest"), ends, levels, "left"))

    copies = F.col("_epochs") + F.when(F.col("_end").isNull() | (F.col("_order") < F.col("_end")), 1).otherwise(0)
    drawn = with_plan(docs, plan).withColumn("_copies", copies).where("_copies > 0")
    return drawn.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).select(*docs.columns, "epoch")
