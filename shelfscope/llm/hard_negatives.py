"""Hard negatives: for every anchor and positive, the rows of other labels that score nearly as high.

Anchors form a minimum spanning tree by distance. A row scores at an anchor what it scores at the anchor's
parent, give or take the edge's length times the row's norm. These bounds pass down the tree, and a row is
scored exactly only at anchors where they reach into a range of scores that is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.session import cut_lineage

ANCHOR_BLOCK = 2048
ROWS_AT_ONCE = 4096
MERGE_SHARES = 32
EXACT_DOUBLE = 2.0**53


def whole_components(scale: int) -> Callable[[], Callable[[pa.Array], list]]:
    """For ``with_arrow_columns``: each vector's length, and the floors of ``scale`` times its components as 64-bit integers.

    Both are null for a vector that takes no part.
    """

    def compute(column: pa.Array) -> list:
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        row = np.repeat(np.arange(len(lengths)), lengths)
        fits = np.abs(whole) <= 2.0**31 / np.sqrt(lengths[row])
        usable = lengths > 0
        usable[row[~fits]] = False
        packed = np.where(fits, whole, 0).astype(np.int64).tobytes()
        ends = 8 * np.cumsum(lengths, dtype=np.int64)
        return [
            [int(n) if ok else None for n, ok in zip(lengths, usable)],
            [packed[end - 8 * int(n) : end] if ok else None for n, ok, end in zip(lengths, usable, ends)],
        ]

    return lambda: compute


def unpack(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.int64).reshape(len(packed), -1)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each point's parent and distance to it (-1 and 0 for the first), and an order for walking the tree.

    Parents come before their children, and a parent's largest branch last, so that a walk has to remember the parents
    of few branches at a time.
    """
    n = len(points)
    parent, length, near = np.full(n, -1), np.zeros(n), np.zeros(n, dtype=np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    outside = np.ones(n, dtype=bool)
    outside[0] = False
    joined = [0]
    for _ in range(n - 1):
        new = int(np.argmin(np.where(outside, distance, np.inf)))
        parent[new], length[new], outside[new] = near[new], distance[new], False
        joined.append(new)
        d = np.linalg.norm(points - points[new], axis=1)
        closer = d < distance
        near[closer], distance[closer] = new, d[closer]
    size, children = np.ones(n, dtype=np.int64), [[] for _ in range(n)]
    for point in reversed(joined[1:]):
        size[parent[point]] += size[point]
        children[parent[point]].append(point)
    order, left = [], [0]
    while left:
        order.append(left.pop())
        left += sorted(children[order[-1]], key=lambda c: -size[c])
    return parent, length, order


class BestRows:
    """The best ``k`` rows seen so far in each of an anchor's score ranges; ties go to the smaller id, repeats count once."""

    def __init__(self, ranges: Sequence[tuple[int, int]], k: int):
        self.low, self.high = np.array(ranges, dtype=np.int64).T.copy()
        self.k = k
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in ranges]

    def open_to(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which rows, with scores between the bounds, may still enter one of the ranges."""
        return ((most >= self.low[:, None]) & (least <= self.high[:, None])).any(axis=0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for i, (old_ids, old_scores) in enumerate(self.found):
            fits = (scores >= self.low[i]) & (scores <= self.high[i])
            if fits.any():
                all_ids, all_scores = np.concatenate([old_ids, ids[fits]]), np.concatenate([old_scores, scores[fits]])
                best = np.lexsort((all_ids, -all_scores))
                again = (np.diff(all_ids[best], prepend=-1) == 0) & (np.diff(all_scores[best], prepend=0) == 0)
                again[0] = False
                best = best[~again][: self.k]
                self.found[i] = all_ids[best], all_scores[best]
                if len(best) == self.k:
                    self.low[i] = max(self.low[i], all_scores[best[-1]])


def search_tree(
    rows: DataFrame, anchors: Sequence, ranges: dict[int, list[tuple[int, int]]], same_label: bool, k: int
) -> DataFrame:
    """The best ``k`` rows per anchor and score range, among rows of the anchor's label or of all others.

    ``anchors`` is a bounded block of rows with ``vec_id``, ``label`` and ``exact``. ``ranges`` lists each anchor's
    ranges as pairs of the lowest and the highest score.
    """
    ids, labels = np.array([a.vec_id for a in anchors]), [a.label for a in anchors]
    points = unpack([a.exact for a in anchors])
    parent, length, order = spanning_tree(points.astype(np.float64))
    last_child = {int(parent[a]): a for a in order}

    def search(batch: pa.RecordBatch, best: dict[int, BestRows]) -> None:
        """Walk the tree once for some rows, keeping bounds of their scores for anchors whose children are still to come."""
        vectors = unpack(batch.column("exact").to_pylist())
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-9)
        # Doubles multiply faster and are as exact while all sums stay below 2**53.
        doubles = float(np.abs(vectors).max()) * float(np.abs(points).max()) * points.shape[1] < EXACT_DOUBLE
        vectors, at = (vectors.astype(np.float64), points.astype(np.float64)) if doubles else (vectors, points)
        row_ids = batch.column("vec_id").to_numpy()
        row_labels = batch.column("label").to_numpy(zero_copy_only=False)
        labelled = {label: (row_labels == label) == same_label for label in set(labels)}
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for a in order:
            above = int(parent[a])
            if above < 0:
                # The root is scored at every row, since all bounds start from it.
                least, most = np.full((2, len(norms)), [[-np.inf], [np.inf]])
                scored = np.arange(len(norms))
            else:
                slack = length[a] * (1 + 1e-9) * norms + 1
                least, most = bounds[above][0] - slack, bounds[above][1] + slack
                if last_child[above] == a:
                    del bounds[above]
                scored = np.flatnonzero(labelled[labels[a]] & best[a].open_to(least, most)) if a in best else []
            if len(scored):
                scores = (vectors if len(scored) == len(norms) else vectors[scored]) @ at[a]
                rounding = 0 if doubles else np.abs(scores) * 2.0**-50
                least[scored], most[scored] = scores - rounding, scores + rounding
                if a in best:
                    wanted = labelled[labels[a]][scored] & (row_ids[scored] != ids[a])
                    best[a].add(row_ids[scored][wanted], scores[wanted].astype(np.int64))
            if a in last_child:
                bounds[a] = least, most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {a: BestRows(ranges[a], k) for a in order if ranges.get(a)}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                search(batch.slice(start, ROWS_AT_ONCE), best)
        found = [(a, i, *kept) for a, b in best.items() for i, kept in enumerate(b.found) if len(kept[0])]
        if found:
            times = [len(f[2]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([ids[f[0]] for f in found], times), pa.int64()), pa.array(np.repeat([f[1] for f in found], times), pa.int32()),
                    pa.array(np.concatenate([f[2] for f in found]), pa.int64()), pa.array(np.concatenate([f[3] for f in found])),
                ],
                names=["anchor_id", "range", "vec_id", "score"],
            )

    found = rows.mapInArrow(run, "anchor_id bigint, range int, vec_id bigint, score bigint")
    found = found.withColumn("share", F.spark_partition_id() % MERGE_SHARES)
    # Tasks' finds are merged in two steps, so that no task sorts what all tasks found for one anchor.
    for keys in (["anchor_id", "range", "share"], ["anchor_id", "range"]):
        order_by = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.dense_rank().over(order_by)).where(F.col("rank") <= k)
    return found.drop("share").distinct()


def hard_negatives(
    df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within the range of hard scores.

    Scores are inner products of integer components, the floor of ``scale`` times each. An anchor's positives are
    the other rows of its label that score highest; a negative has another label and scores between ``low_percent``
    and ``high_percent`` of the positive. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without a negative in range have no row.

    Rows with a null id or label take no part, nor do vectors that are null or empty, hold null or non-finite
    components, or components so large that a score could leave 64 bits. Repeated rows count once; where an id stands for
    different vectors, each is a row of its own, and one of them the anchor. Vectors are compared with those of their own length. Anchors are searched in blocks, which bounds what a task holds.
    """
    # Labels only have to be told apart, so they travel as text.
    known = df.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull()).select(
        F.col(f"`{key}`").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(f"`{vector}`").alias("vector"),
    )
    packed = with_arrow_columns(known, "vector", "length int, exact binary", whole_components(scale), keep=["vec_id", "label", "is_anchor"])
    rows = cut_lineage(packed.where("exact IS NOT NULL"))
    one = F.min(F.struct("length", "label", "exact")).alias("one")
    anchors = cut_lineage(rows.where("is_anchor").groupBy("vec_id").agg(one).select("vec_id", "one.*"))
    results = []
    for length, n in anchors.groupBy("length").count().collect():  # one row per vector length
        same = rows.where(F.col("length") == length).select("vec_id", "label", "exact")
        blocks = -(-n // ANCHOR_BLOCK)
        for b in range(blocks):
            mine = (F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b)
            block = anchors.where(mine).orderBy("vec_id").collect()  # about ANCHOR_BLOCK rows
            if not block:
                continue
            everything = {a: [(-(2**62), 2**62)] for a in range(len(block))}
            best = search_tree(same, block, everything, True, positives).collect()  # a few rows per anchor
            place = {row.vec_id: i for i, row in enumerate(block)}
            ranges: dict[int, list[tuple[int, int]]] = {}
            pairs = []
            for p in best:
                known_ranges = ranges.setdefault(place[p.anchor_id], [])
                pairs.append((p.anchor_id, len(known_ranges), p.vec_id, p.score))
                known_ranges.append((-(-low_percent * p.score // 100), high_percent * p.score // 100))
            if pairs:
                paired = df.sparkSession.createDataFrame(pairs, "anchor_id bigint, range int, positive_id bigint, positive_score bigint")
                found = search_tree(same, block, ranges, False, negatives)
                results.append(cut_lineage(found.join(F.broadcast(paired), ["anchor_id", "range"])))
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not results:
        return df.sparkSession.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, results).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
