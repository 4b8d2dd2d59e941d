"""A Merkle manifest of a dataset: one root over all rows, and for each row a proof that it belongs.

Rows are leaves. Each group of rows (a language, say) has a tree of its own, and the roots of these
trees are the leaves of a last one. A row's position in its tree is written in digits. Within a
bounded block of rows, one digit after the other is grouped away: rows that agree in all higher
digits become the children of one struct, which holds their joint hash. The nested struct of a
block then has all that its rows' proofs need, and is taken apart again without a join. The roots
of blocks are the leaves of the next round, so no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.tables import small_or_shuffled
from seasoncast.session import cut_lineage

BLOCK_ROWS = 1024


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's length in UTF-8 bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), tree: str = "lang",
                    key: str = "doc_id", carry: Sequence[str] = (), fanout: int = 2) -> DataFrame:
    """Hash ``columns`` of every row into one root.

    The rows of each value of ``tree`` are ordered by ``key``; while a tree has several nodes, each
    ``fanout`` consecutive ones become one (the last run may be shorter, down to a single node, which
    is hashed too). The trees' roots, ordered by the value of ``tree`` with null first, are joined in
    the same way. Returns per row ``key``, the columns of ``carry``, ``leaf``, ``subroot`` (its
    tree's root), ``root`` and ``proof``: an array with the hashes ``before`` and ``after`` the node
    at every level. Rows that repeat a key are ordered by their hash; rows without a key come first.
    An empty table gives no rows. Columns that aren't named take no part, whatever their names.
    """
    group = F.struct(F.col(tree).isNotNull().alias("known"), F.coalesce(F.col(tree).cast("string"), F.lit("")).alias("value"))
    row = F.struct(F.col(key).alias("key"), F.struct(F.lit(0).alias("none"), *carry).alias("carried"))
    leaves = docs.select(group.alias("tree"), leaf_hash([F.col(c) for c in columns]).alias("hash"), row.alias("row"))
    blocks = _roll_up(_numbered(leaves, [F.col("row.key"), F.col("hash")]), fanout)
    trees = blocks[-1][0].select(F.lit(0).alias("tree"), F.col("node.hash").alias("hash"), F.col("tree").alias("row"))
    top = _roll_up(_numbered(trees, [F.col("row")]), fanout)
    root = top[-1][0].select("tree", "at", F.col("node.hash").alias("root"), F.expr("CAST(NULL AS STRING)").alias("subroot"), _no_steps().alias("proof"))
    proven = _proofs(top, root, fanout).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("at"), "root", F.col("hash").alias("subroot"), "proof")
    return _proofs(blocks, proven, fanout).select(
        F.col("row.key").alias(key), *(F.col("row.carried")[c].alias(c) for c in carry), F.col("hash").alias("leaf"), "subroot", "root", "proof")


def _no_steps() -> Column:
    return F.expr("CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)")


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add each node's position ``at`` in its tree and the tree's number of nodes ``of``.

    Ranges of the global order are sorted where they are; a range's part of a tree starts where
    the ranges before it ended.
    """
    order = [F.col("tree"), *order]
    ranged = cut_lineage(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("serial", F.monotonically_increasing_id()))
    part = F.shiftright("serial", 33)
    counts = ranged.groupBy("tree", part.alias("part")).agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
    # A tree has at most one row for each range here.
    starts = counts.selectExpr("tree", "part", "first", "sum(rows) OVER (PARTITION BY tree) AS of",
                               "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows AS start")
    return (ranged.withColumn("part", part).join(small_or_shuffled(cut_lineage(starts)), ["tree", "part"])
            .select("tree", (F.col("serial") - F.col("first") + F.col("start")).alias("at"), "of", "hash", "row"))


def _digits(fanout: int, rows: int) -> int:
    """Digits of a position within a block, for trees of up to ``rows`` nodes."""
    digits = 1
    while fanout ** digits < rows and fanout ** (digits + 1) <= BLOCK_ROWS:
        digits += 1
    return digits


def _roll_up(nodes: DataFrame, fanout: int) -> list[tuple[DataFrame, int]]:
    """Tables of blocks with their number of digits: the first over ``nodes``, each next over the
    roots of the one before, until each tree is one block."""
    tables = []
    while True:
        most = nodes.agg(F.max("of")).first()[0] or 0
        if tables and most <= 1:
            return tables
        digits = _digits(fanout, most)
        blocks = cut_lineage(_blocks(nodes, fanout, digits))
        tables.append((blocks, digits))
        nodes = blocks.select("tree", "at", "of", F.col("node.hash").alias("hash"), F.struct("tree", "at").alias("row"))


def _blocks(nodes: DataFrame, fanout: int, count: int) -> DataFrame:
    """Group the digits of ``at`` away, the lowest first, so that each block becomes one nested ``node``.

    All groupings keep the block, so the rows move only once.
    """
    digits = [f"digit{i}" for i in range(count)]
    size = fanout ** count
    grouped = nodes.select(
        "tree", F.expr(f"`at` DIV {size}").alias("block"), "of",
        *((F.expr(f"`at` DIV {fanout ** i}") % fanout).cast("int").alias(d) for i, d in enumerate(digits)),
        F.struct("hash", "row").alias("node")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), F.col("node").alias("node"))))
        joint = F.sha2(F.array_join(F.col("children.node.hash"), ""), 256)
        grouped = (grouped.groupBy("tree", "block", "of", *digits[i + 1:]).agg(children.alias("children"))
                   .withColumn("node", F.struct(F.when(_several(fanout ** i), joint).otherwise(F.col("children")[0]["node"]["hash"]).alias("hash"), "children"))
                   .drop("children"))
    return grouped.select("tree", F.col("block").alias("at"), F.expr(f"(of + {size - 1}) DIV {size}").alias("of"), F.col("of").alias("nodes"), "node")


def _several(width: int) -> Column:
    """Whether a tree of ``of`` leaves still has several nodes when each covers ``width`` of them."""
    return F.col("of") > width


def _proofs(tables: list[tuple[DataFrame, int]], above: DataFrame, fanout: int) -> DataFrame:
    """Take the blocks apart from the last table to the first; ``above`` has the proof of each tree's root.

    Blocks find the proof of their own root by one join, with a row for each block; the nodes of a
    block get theirs from the nested struct.
    """
    for i, (blocks, digits) in enumerate(reversed(tables)):
        rows = blocks.drop("of").withColumnRenamed("nodes", "of").join(above, ["tree", "at"])
        for digit in reversed(range(digits)):
            hashes = F.col("node.children.node.hash")
            rows = rows.withColumn("child", F.explode(F.transform("node.children", lambda child, at: F.struct(
                child["node"].alias("node"),
                F.struct(F.array_join(F.slice(hashes, 1, at), "").alias("before"),
                         F.array_join(F.slice(hashes, at + 2, fanout), "").alias("after")).alias("step"))))
            ).select("of", "root", "subroot", F.col("child.node").alias("node"),
                     F.when(_several(fanout ** digit), F.concat(F.array("child.step"), "proof")).otherwise(F.col("proof")).alias("proof"))
        rows = rows.select("root", "subroot", "proof", F.col("node.hash").alias("hash"), F.col("node.row").alias("row"))
        if i < len(tables) - 1:
            above = rows.select("row.tree", "row.at", "root", "subroot", "proof")
    return rows
