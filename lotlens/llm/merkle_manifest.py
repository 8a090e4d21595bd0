"""Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

The rows of a group (a language, say) are the leaves of a binary hash tree in order of their ids,
and the groups' roots are in turn the leaves of the dataset's tree.  The digits of a
leaf's rank name its path.  Blocks of ``BLOCK`` leaves are rolled up by grouping away one digit
after the other, the lowest first, each parent holding its children as nested structs.  What is above the
blocks is a tree over their roots, built the same way.  One transform of a block's nested structs
then gives every leaf its siblings up to the dataset's root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import same
from lotlens.operators.joins import small
from lotlens.operators.ordering import global_sequence
from lotlens.workspace import materialize

BITS = 5  # a digit of the rank stands for this many levels of the tree
DIGITS = 2  # digits of the rank inside a block, so blocks have 1,024 leaves
BLOCK = 1 << BITS * DIGITS


def row_hash(*values: Column) -> Column:
    """Hash of a row: SHA-256 of each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's hash and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def proof_hash(siblings: Column) -> Column:
    """One hash over all siblings of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _roll_up(nodes: DataFrame) -> DataFrame:
    """(group, block, size, tree) per block of ``nodes`` (group, pos, size, node); ``size`` counts the group's nodes.

    Each struct has its ``hash``, its ``children`` and ``levels``, the hashes between the two from the children's up.
    """
    digits = [f"digit{d}" for d in range(DIGITS)]
    rows = nodes.select("group", F.shiftright("pos", DIGITS * BITS).alias("block"), "size", "node",
                        *[F.shiftright("pos", d * BITS).bitwiseAND((1 << BITS) - 1).cast("int").alias(name) for d, name in enumerate(digits)])
    rows = rows.repartition("group", "block")  # all groupings below keep these keys, so rows move only once
    for d, digit in enumerate(digits):
        keys = ["group", "block", "size", *digits[d + 1:]]
        ordered = F.array_sort(F.collect_list(F.struct(digit, "node")), lambda a, b: a[digit] - b[digit])
        rows = rows.groupBy(*keys).agg(ordered.alias("found")).select(*keys, F.transform("found", lambda x: x["node"]).alias("children"))
        rows = rows.withColumn("level0", F.transform("children", lambda x: x["hash"]))
        for k in range(BITS):
            below = F.col(f"level{k}")
            # A group with one node left is finished; in others a node without a partner is hashed alone.
            rows = rows.withColumn(f"level{k + 1}", F.when(_hashed(d, k), _pairs(below)).otherwise(below))
        levels = F.array(*[f"level{k}" for k in range(BITS)])
        rows = rows.select(*keys, F.struct(F.get(f"level{BITS}", F.lit(0)).alias("hash"), levels.alias("levels"), "children").alias("node"))
    return rows.withColumnRenamed("node", "tree")


def _hashed(digit: int, bit: int) -> Column:
    """Whether the group still has several nodes at this bit of the rank, which are then hashed in pairs."""
    return F.col("size") > 1 << (digit * BITS + bit)


def _pairs(hashes: Column) -> Column:
    """Hashes of every two neighbours; of the last alone where it has none."""
    starts = F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(2))
    return F.transform(starts, lambda i: F.sha2(F.concat(F.get(hashes, i), F.coalesce(F.get(hashes, i + 1), F.lit(""))), 256))


def _steps(levels: Column, i: Column, digit: int) -> Column:
    """Siblings of the ``i``-th child up to its parent."""
    steps = []
    for k in range(BITS):
        at = F.floor(i / (1 << k)).cast("int")
        right = at % 2 == 1
        other = F.coalesce(F.get(levels[k], F.when(right, at - 1).otherwise(at + 1)), F.lit(""))
        steps.append(F.when(_hashed(digit, k), F.struct(F.when(right, other).otherwise("").alias("before"),
                                                        F.when(right, "").otherwise(other).alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _children(nodes: Column, digit: int) -> Column:
    """The children of an array of (node, siblings), with their own siblings put before their parent's."""
    return F.flatten(F.transform(nodes, lambda parent: F.transform(parent["node"]["children"], lambda child, i: F.struct(
        child.alias("node"), F.concat(_steps(parent["node"]["levels"], i, digit), parent["siblings"]).alias("siblings")))))


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(group, row, siblings, group_root, root) per node.

    ``finish`` gives the groups' roots (group, hash) their own siblings, ``group_root`` and ``root``.
    """
    blocks = materialize(_roll_up(nodes), "manifest_blocks")
    largest = blocks.agg(F.max("size")).first()[0]
    if largest is not None and largest > BLOCK:
        parents = blocks.select("group", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                F.struct("tree.hash", F.struct("block").alias("row")).alias("node"))
        above = _prove(parents, finish).select("group", F.col("row.block").alias("block"), "siblings", "group_root", "root")
    else:
        above = finish(blocks.select("group", "tree.hash")).withColumn("block", F.lit(0).cast("long"))
    # One row per block, not per leaf.
    above = small(materialize(above.withColumnsRenamed({"group": "_group", "block": "_block"}), "manifest_tops"))
    found = F.array(F.struct(F.col("tree").alias("node"), "siblings"))
    for digit in reversed(range(DIGITS)):
        found = _children(found, digit)
    leaves = (blocks.join(above, same(blocks, above, {"group": "_group", "block": "_block"}))
              .select("group", "group_root", "root", F.explode(found).alias("leaf")))
    return leaves.select("group", "leaf.node.row", "leaf.siblings", "group_root", "root")


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Nodes (group, pos, size, node) from ``rows`` (group, hash, row), ranked in ``order`` within their group."""
    placed = global_sequence(rows, [F.col("group").asc_nulls_first(), *order])
    groups = small(placed.groupBy(F.col("group").alias("_group")).agg(F.min("seq").alias("first"), F.count("*").alias("size")))
    return (placed.join(groups, same(placed, groups, {"group": "_group"}))
            .select("group", (F.col("seq") - F.col("first")).alias("pos"), "size", F.struct("hash", "row").alias("node")))


def _dataset_tree(roots: DataFrame) -> DataFrame:
    """Siblings of the groups' roots in the tree over all groups, ordered by group with null first."""
    whole = roots.select(F.lit(0).alias("group"), F.struct("group", "hash").alias("row"), "hash")
    own = lambda top: top.select("group", F.array().cast("array<struct<before:string,after:string>>").alias("siblings"),
                                 F.lit(None).cast("string").alias("group_root"), F.col("hash").alias("root"))
    proofs = _prove(_ranked(whole, [F.col("row.group").asc_nulls_first()]), own)
    return proofs.select("row.group", "siblings", F.col("row.hash").alias("group_root"), "root")


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """Leaf hash and proof of every row: ``id_col``, ``leaf``, ``siblings``, ``group_root``, ``root``.

    The leaf covers ``columns``.  ``fold(leaf, siblings)`` gives ``root`` again as long as the row is
    unchanged.  ``siblings`` has a (``before``, ``after``) pair of hashes per level, empty where there is
    none.  ``carry`` names further expressions over the row to return.  Rows with a null group form a
    group, the first; null ids come first in theirs, and rows that share an id follow by leaf hash, so the root
    does not depend on how the table is stored.  An empty table has no rows and no root.
    """
    carry = carry or {}
    leaves = docs.select(F.col(group_col).alias("group"), row_hash(*[F.col(c) for c in columns]).alias("hash"),
                         F.struct(F.col(id_col).alias("id"), *[e.alias(f"carry_{name}") for name, e in carry.items()]).alias("row"))
    # Texts are hashed once; from here on only hashes move.
    leaves = materialize(leaves, "manifest_leaves")
    ranked = _ranked(leaves.withColumn("row", F.struct("hash", "row.*")), [F.col("row.id").asc_nulls_first(), F.col("hash")])
    proofs = _prove(ranked, _dataset_tree)
    return proofs.select(F.col("row.id").alias(id_col), F.col("row.hash").alias("leaf"), "siblings", "group_root", "root",
                         *[F.col(f"row.carry_{name}").alias(name) for name in carry])
