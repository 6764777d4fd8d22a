"""A Merkle manifest of a table: one root digest, and for every row a witness that ties it to that root.

Leaves are appended in order. A run of siblings closes into its parent as soon
as it is full, and every subtree keeps the part of its witness that is known:
the digests before it at once, those after it as later siblings complete. Tasks
build aligned blocks of leaves this way; the roots of blocks are then appended
like leaves one floor up, until each tree has one root. Going down again, a
block hands its own witness on to its leaves, so no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimforge.sources.tables import checkpoint_dir

#: Siblings in a full run, and the levels that one task builds at a time.
FANOUT = 8
BLOCK_LEVELS = 4
#: From a leaf up: the digests before and after its subtree in each run of siblings.
WITNESS = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and the value; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


class Subtree:
    """A finished subtree with its witness so far: digests before and after it in its run, and the parent once that closed."""

    __slots__ = ("after", "before", "digest", "parent")

    def __init__(self, digest: str, before: str):
        self.digest, self.before, self.after, self.parent = digest, before, "", None

    def witness(self) -> list[dict[str, str]]:
        levels, node = [], self
        while node.parent:
            levels.append({"before": node.before, "after": node.after})
            node = node.parent
        return levels


class OpenTree:
    """A tree that grows by appending; ``runs`` holds the open run of siblings on each level."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.runs: list[list[Subtree]] = []

    def append(self, digest: str, level: int = 0) -> Subtree:
        if level == len(self.runs):
            self.runs.append([])
        run = self.runs[level]
        added = Subtree(digest, "".join(s.digest for s in run))
        for earlier in run:
            earlier.after += digest
        run.append(added)
        if len(run) == self.fanout:
            self._close(level)
        return added

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        parent = self.append(digest("".join(s.digest for s in run)), level + 1)
        for child in run:
            child.parent = parent

    def finish(self, levels: int) -> Subtree:
        """Close what is open below ``levels``; the one subtree there is the root."""
        for level in range(levels):
            if self.runs[level]:
                self._close(level)
        return self.runs[levels][0]


def _levels(size: int, block: int) -> int:
    """How many levels a block of a tree with ``size`` leaves has: all, if the tree is no larger than a block."""
    levels = 0
    while FANOUT**levels < min(size, block):
        levels += 1
    return levels


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) within their ``tree`` and the tree's ``size``.

    Rows are spread by range, so a tree with most of them takes many tasks.
    """
    checkpoint_dir(rows.sparkSession)
    spread = rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    tree = Window.partitionBy("tree")  # one row for each part that a tree reaches
    starts = spread.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "tree", "_part",
        F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(tree).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order)) + F.col("_start") - 1
    return spread.join(starts, ["tree", "_part"]).withColumn("position", place.cast("long")).drop("_part", "_start")


def _witnessed(nodes: DataFrame, block_levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree (``tree``, ``digest``), and the nodes of each floor, leaves first."""
    block = FANOUT**block_levels
    fields = "tree string, position long, size long, digest string"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        size, grown = rows.column("size")[0].as_py(), OpenTree()
        for leaf in rows.column("digest").to_pylist():
            grown.append(leaf)
        top = grown.finish(_levels(size, block))
        found = {"tree": rows.column("tree")[0].as_py(), "position": rows.column("position")[0].as_py() // block, "size": -(-size // block), "digest": top.digest}
        return pa.Table.from_pylist([found], schema=schema)

    floors, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while True:
        blocks = floors[-1].select("tree", "position", "size", "digest").groupBy("tree", F.expr(f"position div {block}"))
        floors.append(blocks.applyInArrow(root, fields).checkpoint())
        if largest <= block:
            return floors.pop(), floors
        largest = -(-largest // block)


def _hand_down(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and their whole ``witness``, from those of the block roots ``above``."""
    block = FANOUT**block_levels
    fields = StructType([*nodes.schema.fields, *StructType.fromDDL(f"subroot string, root string, witness {WITNESS}").fields])
    schema = to_arrow_schema(fields)

    def extend(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.drop_columns("_block").sort_by("position")
        grown = OpenTree()
        leaves = [grown.append(leaf) for leaf in rows.column("digest").to_pylist()]
        grown.finish(_levels(rows.column("size")[0].as_py(), block))
        known = top.to_pylist()[0]
        columns = [[known["subroot"]] * len(leaves), [known["root"]] * len(leaves), [leaf.witness() + known["witness"] for leaf in leaves]]
        return pa.Table.from_arrays([*rows.columns, *[pa.array(c, schema.field(len(rows.columns) + i).type) for i, c in enumerate(columns)]], schema=schema)

    blocks = nodes.withColumn("_block", F.expr(f"position div {block}")).groupBy("tree", "_block")
    tops = above.select("tree", F.col("position").alias("_block"), "subroot", "root", "witness").groupBy("tree", "_block")
    return blocks.cogroup(tops).applyInArrow(extend, fields)


def witnesses(leaves: DataFrame, tree: str, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row of ``leaves`` with the ``subroot`` of its tree, the ``root`` over all trees and its ``witness``.

    ``leaves`` has a ``digest``. Rows with an equal value of ``tree`` (null is a
    value) form one tree in the order of the columns ``order``, then of digests.
    The subroots form the top tree, in the order of ``tree``, null first. A tree
    with one leaf is that leaf. The columns ``position``, ``size``, ``subroot``,
    ``root`` and ``witness`` must not be in ``leaves``; no row gives no row.
    """
    # A null sorts before every text, and is a tree of its own.
    named = leaves.withColumnRenamed(tree, "_tree").withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("_tree").cast("string")), F.lit("")))
    subroots, floors = _witnessed(_in_order(named, [*order, "digest"]), block_levels)
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    root, top_floors = _witnessed(_in_order(top, ["of"]), block_levels)
    above = root.select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    for nodes in reversed(top_floors):
        above = _hand_down(nodes, above, block_levels)
    above = above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "witness")
    for nodes in reversed(floors):
        above = _hand_down(nodes, above, block_levels)
    return above.drop("tree", "position", "size").withColumnRenamed("_tree", tree)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 over the digests of a witness, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)
