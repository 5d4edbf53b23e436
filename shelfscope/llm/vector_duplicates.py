"""Near duplicates among embeddings: Euclidean hashing finds candidates, exact cosines decide.

Vectors are scaled to length one, where a cosine is a Euclidean distance. Random projections with Gaussian
weights, cut into cells of equal width, fall into the same cell the more often the closer two vectors are. A
table's bucket is one cell of each of its projections, and vectors that share a bucket in any table are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.llm.components import connected_components
from shelfscope.session import cut_lineage

TABLES = 16
PROJECTIONS = 16
CELL_WIDTH = 2.0
TILE = 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one; scaling by the largest component first keeps squares finite."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(tables: int, projections: int, seed: int = 0) -> Callable[[], Callable[[pa.Array], list]]:
    """For ``with_arrow_columns``: the number of each vector's bucket in every table."""

    def make() -> Callable[[pa.Array], list]:
        drawn: dict[int, tuple[np.ndarray, ...]] = {}

        def compute(column: pa.Array) -> list:
            codes = np.empty((len(column), tables), dtype=np.int64)
            lengths = pc.list_value_length(column).to_numpy()
            for length in map(int, np.unique(lengths)):
                if length not in drawn:
                    draw = np.random.default_rng([seed, length])
                    weights = draw.standard_normal((length, tables * projections))
                    mixers = draw.integers(-(2**62), 2**62, projections) * 2 + 1
                    drawn[length] = weights, draw.uniform(0, CELL_WIDTH, tables * projections), mixers
                weights, offsets, mixers = drawn[length]
                mine = np.flatnonzero(lengths == length)
                cells = np.floor((unit_rows(column.take(pa.array(mine))) @ weights + offsets) / CELL_WIDTH).astype(np.int64)
                codes[mine] = (cells.reshape(len(mine), tables, projections) * mixers).sum(axis=2)
            ends = np.arange(0, codes.size + 1, tables, dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))]

        return compute

    return make


def link_tile(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compare the vectors of one tile: all of one block, or those of one block with those of another.

    A pair counts in the first table whose bucket it shares. Each linked vector is returned once, with the number of
    vectors that it links to here and the smallest node that it reaches here.
    """

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        units = unit_rows(tile.column("vector").chunk(0))
        node, copies, own = (tile.column(c).to_numpy() for c in ("node", "copies", "own"))
        codes = tile.column("codes").chunk(0).flatten().to_numpy().reshape(len(node), -1)
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        linked = units[a] @ units[b].T >= similarity
        for table in range(tile.column("table")[0].as_py()):
            linked &= codes[a, table][:, None] != codes[b, table]
        if low == high:
            linked = np.triu(linked, 1)
        links = np.zeros(len(node), dtype=np.int64)
        links[a] += linked @ copies[b]
        links[b] += copies[a] @ linked
        one, other = np.nonzero(linked)
        one, other, root, before = a[one], b[other], node.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[one], root[other])
            np.minimum.at(root, one, least)
            np.minimum.at(root, other, least)
        found = links > 0
        return pa.table({"node": node[found], "root": root[found], "links": links[found]})

    return run


def near_duplicate_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = 0.98,
    tables: int = TABLES, projections: int = PROJECTIONS,
) -> DataFrame:
    """Group the vectors of equal labels that are linked by a cosine of ``similarity`` or more.

    Returns one row per row of ``df``: ``vec_id``; ``n_links``, the number of other rows linked directly;
    ``component_id``, the smallest id reachable by links; and ``kept``, whether that is the row's own. No pair
    below the bound is linked, and equal vectors always are. With the default numbers of tables and projections, hashing
    finds 99 in 100 pairs right at a cosine of 0.98, and more of closer ones. More tables find more; more projections
    leave fewer chance meetings among very many vectors.

    Null labels, and vectors that are null, empty, zero or hold null or non-finite components, link with nothing.
    Vectors of different lengths don't link. A row without an id is returned as kept, in no component. Rows that repeat
    an id count as rows of their own.

    Equal vectors are compared once for all. A crowded bucket is dealt into blocks, and tasks compare two blocks at a time.
    """
    rows = df.select(F.col(f"`{key}`").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    digests: dict[str, Column] = {name: F.xxhash64(F.lit(i), "label", "vector") for i, name in enumerate(("face", "face2"))}

    distinct = rows.where(usable).withColumns(digests).groupBy(*digests).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label")
    )
    coded = cut_lineage(with_arrow_columns(distinct, "vector", "codes array<bigint>", bucket_codes(tables, projections), keep=distinct.columns))

    bucket = ["label", "length", "table", "code"]
    entries = coded.select("face", "node", "label", F.size("vector").alias("length"), F.posexplode("codes").alias("table", "code"))
    crowded = entries.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / TILE)
    met = entries.join(crowded, bucket).withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high")
    ))
    members = met.join(coded.drop("label", "face2"), ["face", "node"]).select(
        *bucket, "own", F.inline(tiles), "node", "copies", "vector", "codes"
    )
    found = cut_lineage(members.groupBy(*bucket, "low", "high").applyInArrow(link_tile(similarity), "node bigint, root bigint, links bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    others = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    told = coded.join(links, "node", "left").join(components, "node", "left").where(others > 0).select(
        *digests, others.alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    named = rows.select("vec_id", *[F.when(usable, digest).alias(name) for name, digest in digests.items()])
    component = F.coalesce("component_id", "vec_id")
    return named.join(told, list(digests), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
