"""A Merkle manifest of a dataset: one digest for the whole, one per group, and a proof for every row.

Digests are lowercase hexadecimal SHA-256. Rows are leaves; within a group they stand in order, and every
three neighbours become one parent until a single node remains. The groups' last nodes form a tree in
the same way. Tree levels are columns: within a block of neighbours, lag and lead columns at the fixed
offsets of a level hold each node's siblings, and the row of a parent's first child holds the parent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import cut_lineage

CHILDREN = 3
LEVELS = 7
BLOCK = CHILDREN**LEVELS
STEPS = "array<struct<before:string,after:string>>"


def field_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of some values: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and itself as text."""
    parts = []
    for c in columns:
        text = (F.col(f"`{c}`") if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings along its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def in_order(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each node's position in its ``tree`` from 0, and ``size``, the number of its nodes.

    Nodes are dealt out by ranges of the order, so that a large tree is numbered by many tasks.
    """
    ranged = cut_lineage(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(starts, ["tree", "part"]).withColumn("place", F.col("place") + F.col("start")).drop("part", "start")


def climb(nodes: DataFrame) -> DataFrame:
    """Raise every node by ``LEVELS`` levels: ``steps`` holds its way up to the top of its block, ``top`` the digest there.

    ``top`` stands on the first row of each block alone. A tree stops at its single last node.
    """
    nodes = nodes.selectExpr("*", f"place div {BLOCK} AS block", "digest AS top")
    block = "OVER (PARTITION BY tree, block ORDER BY place)"
    sides = [f"side{level}" for level in range(LEVELS)]
    for level, side in enumerate(sides):
        span = CHILDREN**level
        width, number = f"ceil(size / {span})", f"(place div {span})"
        slot = f"({number} % {CHILDREN})"
        run = f"least({CHILDREN}, {width} - {number} + {slot})"
        before = ", ".join(f"if({slot} >= {i}, lag(top, {i * span}) {block}, '')" for i in range(CHILDREN - 1, 0, -1))
        after = ", ".join(f"if({slot} + {i} < {run}, lead(top, {i * span}) {block}, '')" for i in range(1, CHILDREN))
        siblings = f"named_struct('before', concat({before}), 'after', concat({after}))"
        nodes = nodes.selectExpr("*", f"CASE WHEN place % {span} = 0 AND {width} > 1 THEN {siblings} END AS {side}")
        parent = f"if({width} = 1, top, sha2(concat(top, {side}.after), 256))"
        nodes = nodes.withColumn("top", F.expr(f"CASE WHEN place % {span * CHILDREN} = 0 THEN {parent} END"))
    # The latest node at or before a row is its ancestor, so its siblings are the row's step at that level.
    ancestors = ", ".join(f"last({side}, true) {block}" for side in sides)
    return nodes.withColumn("steps", F.expr(f"array_compact(array({ancestors}))")).drop(*sides)


def raise_trees(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to every node of some trees its ``proof`` and what ``crown`` tells of its tree.

    ``nodes`` holds ``tree``, ``place``, ``size``, ``digest`` and columns to carry along. ``crown`` takes ``tree`` and
    ``digest`` of the trees' last nodes and returns per ``tree`` the rest of the way up as ``proof``, with more columns.
    """
    layers = [nodes]
    longest = nodes.agg(F.max("size")).first()[0] or 0
    while longest > 1 or len(layers) == 1:
        tops = climb(layers[-1]).where(F.col("place") % BLOCK == 0)
        layers.append(cut_lineage(tops.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
        )))
        longest = -(-longest // BLOCK)
    above = crown(layers.pop().select("tree", "digest")).withColumn("block", F.lit(0).cast("bigint"))
    while True:
        raised = climb(layers.pop()).join(above, ["tree", "block"]).withColumn("proof", F.concat("steps", "proof"))
        raised = raised.drop("steps", "top", "block", "size")
        if not layers:
            return raised.drop("place")
        above = cut_lineage(raised.drop("digest").withColumnRenamed("place", "block"))


def merkle_manifest(df: DataFrame, key: str, group: str, columns: Sequence[str], keep: Sequence[str | Column] = ()) -> DataFrame:
    """Every row's key with ``leaf``, ``subroot``, ``root`` and ``proof``, and the columns or expressions in ``keep``.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of all rows of the row's ``group`` in the order of
    ``key``, and ``root`` that of the table, whose groups stand in bytewise order with null first.
    ``fold_proof(leaf, proof)`` gives ``root`` back as long as the row is what it was.

    Null keys come first. Rows with equal keys follow the order of their digests, so the result never depends on how
    the table is stored; repeated rows are leaves of their own. Empty texts differ from nulls. An empty table has
    an empty manifest. Other columns of ``df`` play no part, whatever their names.
    """
    leaves = cut_lineage(df.select(
        F.struct(F.col(f"`{key}`"), *keep).alias("kept"),
        F.col(f"`{key}`").alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        field_digest(columns).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
    ))

    def over_groups(subroots: DataFrame) -> DataFrame:
        groups = in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), ["member"])
        raised = raise_trees(cut_lineage(groups), lambda top: top.select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof")))
        return raised.select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    placed = cut_lineage(in_order(leaves, ["key", "digest", "copy"]).drop("key", "copy"))
    return raise_trees(placed, over_groups).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
