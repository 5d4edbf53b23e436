"""Exact top-k search by inner product with a vector-approximation file.

Each component is an integer, and the approximation file keeps one byte of it: the number of its cell.
Cells bound every inner product from both sides, so a scan of the small file leaves a few candidates per
query; their exact vectors are read in order of the upper bound until the k-th result is certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.session import cut_lineage

QUERY_BLOCK = 1024
CELLS = 256


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``exact``, every component as the floor of ``scale`` times it.

    Leaves out vectors that are null or empty or hold a null or non-finite component, or one so large that an inner
    product of such vectors could leave 64 bits (for 64 components, beyond 2**28 after scaling).
    """
    vector = f"`{vector}`"
    bound = F.lit(2.0**31) / F.sqrt(F.size(vector))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= bound))
    return df.where((F.size(vector) > 0) & fits).select(
        F.col(f"`{key}`").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("exact"),
    )


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def inner_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, x: total + x)


def scan_cells(cells: DataFrame, ids: np.ndarray, queries: np.ndarray, least: int, width: int, k: int) -> DataFrame:
    """The vectors that may be among a query's k best within their task, with both bounds of their score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positive = (width - 1) * np.maximum(queries, 0).sum(axis=1)
        negative = (width - 1) * np.minimum(queries, 0).sum(axis=1)
        best = np.full((len(ids), k), -np.inf)
        found: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                vec_ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), dtype=np.uint8)
                base = queries @ (least + width * codes.reshape(len(vec_ids), -1).T.astype(np.float64))
                base[ids[:, None] == vec_ids] = -np.inf
                low = base + negative[:, None]
                best = np.partition(np.hstack([best, low]), -k, axis=1)[:, -k:]
                row, column = np.nonzero((base + positive[:, None] >= best[:, :1]) & (base > -np.inf))
                found.append((row, vec_ids[column], low[row, column], base[row, column] + positive[row]))
        if found:
            row, vec_ids, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
            kept = high >= best[row, 0]
            columns = [ids[row[kept]], vec_ids[kept], low[kept].astype(np.int64), high[kept].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "low", "high"])

    return cells.mapInArrow(run, "query_id bigint, vec_id bigint, low bigint, high bigint")


def search_block(exact: DataFrame, cells: DataFrame, block: list, least: int, width: int, k: int) -> DataFrame:
    """The k best vectors of at most a block of queries."""
    ids = np.array([q.vec_id for q in block], dtype=np.int64)
    queries = np.array([q.exact for q in block], dtype=np.float64)
    candidates = scan_cells(cells, ids, queries, least, width, k)
    query = Window.partitionBy("query_id")
    kth = candidates.withColumn("_n", F.row_number().over(query.orderBy(F.desc("low")))).where(f"_n <= {k}")
    bound = kth.groupBy("query_id").agg(F.min("low").alias("_bound"), F.count("*").alias("_n"))
    candidates = cut_lineage(
        candidates.join(bound, "query_id").where(F.col("high") >= F.when(F.col("_n") < k, F.col("high")).otherwise(F.col("_bound")))
        .select("query_id", "vec_id", "high", F.rank().over(query.orderBy(F.desc("high"))).alias("_place"))
    )
    asked = exact.sparkSession.createDataFrame([(q.vec_id, q.exact) for q in block], "query_id bigint, query array<bigint>")

    def scored(some: DataFrame) -> DataFrame:
        return some.join(exact, "vec_id").join(F.broadcast(asked), "query_id").select(
            "query_id", "vec_id", inner_product(F.col("query"), F.col("exact")).alias("score")
        )

    first = cut_lineage(scored(candidates.where(F.col("_place") <= k)))
    certain = first.withColumn("_n", F.row_number().over(query.orderBy(F.desc("score")))).where(f"_n = {k}")
    rest = candidates.where(F.col("_place") > k).join(certain.select("query_id", F.col("score").alias("_kth")), "query_id")
    together = first.unionByName(scored(rest.where("high >= _kth").select("query_id", "vec_id")))
    order = query.orderBy(F.desc("score"), "vec_id")
    return together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows of ``df`` that fulfil ``is_query``; candidates are all rows with as many
    components, but for rows with the query's own key. Scores are exact over integer components, the
    floor of ``scale`` times each, and ties go to the smaller key. Queries with fewer than ``k``
    candidates get them all. Vectors that are null, empty, or hold null or non-finite components take
    no part, nor do null keys; repeated rows count once.

    Copies of one vector can fill at most ``k`` places of a result, so only the ``k + 1`` smallest keys
    of each distinct vector are searched. Queries run in blocks, which bounds what a task holds.
    """
    known = df.where(F.col(key).isNotNull())
    copies = Window.partitionBy("exact").orderBy("vec_id")
    exact = cut_lineage(
        integer_vectors(known, key, vector, scale)
        .withColumn("_copy", F.dense_rank().over(copies)).where(F.col("_copy") <= k + 1)
        .drop("_copy").dropDuplicates(["exact", "vec_id"])
    )
    queries = cut_lineage(integer_vectors(known.where(is_query), key, vector, scale).distinct())
    results = []
    for size, n in queries.groupBy(F.size("exact")).count().collect():  # one row per vector length
        same = exact.where(F.size("exact") == size)
        least, most = same.agg(F.min(F.array_min("exact")), F.max(F.array_max("exact"))).first()
        width = -(-(most - least + 1) // CELLS)

        def make(least=least, width=width):
            return lambda column: [[row.tobytes() for row in ((matrix(column) - least) // width).astype(np.uint8)]]

        cells = cut_lineage(with_arrow_columns(same, "exact", "cells binary", make, keep=["vec_id"]))
        blocks = -(-n // QUERY_BLOCK)
        for b in range(blocks):
            wanted = (F.size("exact") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b)
            block = queries.where(wanted).collect()  # about QUERY_BLOCK rows
            if block:
                results.append(cut_lineage(search_block(same, cells, block, least, width, k)))
    columns = ["query_id", "rank", "vec_id", "score"]
    if not results:
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.unionByName, results).select(*columns)
