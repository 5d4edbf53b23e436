"""Random forests whose trees grow side by side.

Spark draws the rows of every tree from the whole training table, brings each tree's rows together and grows one tree
per group, so only finished trees reach the driver. A forest is a stage of a ``pyspark.ml`` pipeline and is stored with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A node is split where that lowers the impurity of its rows by more than this share of their weight.
LEAST_GAIN = 1e-9
#: Trees whose drawn rows travel in one batch.
TOGETHER = 8
#: The arrays of a tree, by node; rows above the threshold go to the node after ``child``, others to ``child``, which is 0 at a leaf.
ARRAYS = {"feature": np.int16, "threshold": np.float32, "child": np.int32, "value": np.float32}
TREE = "tree int, " + ", ".join(f"{name} binary" for name in ARRAYS)


def _within(sums: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Running sums that start anew in each run of rows."""
    running = np.cumsum(sums)
    return running - np.repeat(running[first] - sums[first], sizes)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return first, np.diff(np.append(first, len(keys)))


def _purity(node: np.ndarray, y: np.ndarray, w: np.ndarray, classes: int) -> np.ndarray:
    """For rows in order within their nodes: the purity after a split behind each row.

    Purity is the sum of squared class weights, or the squared sum of a number, over the weight of each side.
    """
    first, sizes = _runs(node)
    last = np.repeat(first + sizes - 1, sizes)
    below = _within(w, first, sizes)
    above = below[last] - below
    if classes:
        kind = node.astype(np.int64) * classes + y
        order = np.argsort(kind, kind="stable")
        group, members = _runs(kind[order])
        held, whole = np.empty(len(w)), np.empty(len(w))
        upto = _within(w[order], group, members)
        held[order], whole[order] = upto - w[order], np.repeat(upto[group + members - 1], members)
        squares, mixed = _within(w * (2 * held + w), first, sizes), _within(w * whole, first, sizes)
        left, right = squares, mixed[last] - 2 * mixed + squares
    else:
        part = _within(w * y, first, sizes)
        left, right = part**2, (part[last] - part) ** 2
    return left / below + right / np.maximum(above, 1e-300) * (above > 0)


def _flag_purity(node: np.ndarray, y: np.ndarray, w: np.ndarray, above: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For each node: the purity after a split by one flag, -1 where all its rows are on one side.

    ``above`` tells which rows have the flag; ``sums`` holds each node's weight by class, added up in the order of the rows.
    """
    held = np.bincount(node[above] * sums.shape[1] + y[above], weights=w[above], minlength=sums.size).reshape(sums.shape)
    rest = sums - held
    n, left = held.sum(axis=1), rest.sum(axis=1)
    parted = (n > 0) & (left > 0)
    return np.where(parted, (held**2).sum(axis=1) / np.where(parted, n, 1) + (rest**2).sum(axis=1) / np.where(parted, left, 1), -1)


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, classes: int, tried: int, depth: int, draw: np.random.Generator) -> dict[str, np.ndarray]:
    """A tree over weighted rows, level by level; every node tries ``tried`` features. ``classes`` is 0 for numbers."""
    low, high = x.min(axis=0), x.max(axis=0)
    flags = np.flatnonzero(((x == low) | (x == high)).all(axis=0) & (low < high))
    ticked = x[:, flags] > low[flags]
    flag_at = np.full(x.shape[1], -1)
    flag_at[flags] = range(len(flags))
    sorted_by = {f: np.argsort(x[:, f], kind="stable") for f in np.setdiff1d(np.flatnonzero(low < high), flags)}
    at, width = np.zeros(len(x), dtype=np.int64), 1  # each row's place among the nodes of the level; -1 once its node is a leaf
    feature, threshold, child, value = [], [], [], []
    nodes = 1
    for level in range(depth + 1):
        live = np.flatnonzero(at >= 0)
        weight = np.bincount(at[live], weights=w[live], minlength=width)
        if classes:
            kinds, place = np.unique(at[live] * classes + y[live], return_inverse=True)
            held = np.bincount(place, weights=w[live])
            before = np.bincount(kinds // classes, weights=held**2, minlength=width) / weight
            best_kind = np.lexsort((kinds, -held, kinds // classes))
            guess = (kinds % classes)[best_kind[_runs((kinds // classes)[best_kind])[0]]]
        else:
            sums = np.bincount(at[live], weights=w[live] * y[live], minlength=width)
            before, guess = sums**2 / weight, sums / weight
        most, chosen, border = before + LEAST_GAIN * weight, np.full(width, -1), np.zeros(width, dtype=np.float32)
        if level < depth:
            chance = np.argsort(draw.random((width, x.shape[1])), axis=1)[:, :tried]
            usable = np.zeros((width, x.shape[1]), dtype=bool)
            np.put_along_axis(usable, chance, True, axis=1)
            if classes and len(flags):
                # A node tries few flags, so each pass takes the next one of every node.
                node, kind, mass = at[live], y[live], w[live]
                sums = np.bincount(node * classes + kind, weights=mass, minlength=width * classes).reshape(width, classes)
                for tries in flag_at[chance].T:
                    known = tries[node] >= 0
                    top = _flag_purity(node, kind, mass, known & ticked[live, tries[node]], sums)
                    better = top > most
                    most[better], chosen[better], border[better] = top[better], flags[tries[better]], low[flags[tries[better]]]
            elif len(flags):
                # Features with two values need no order: one pass sums what lies above for all of them.
                order = live[np.argsort(at[live], kind="stable")]
                first, above = _runs(at[order])[0], ticked[order] * w[order, None]
                n, part = (np.add.reduceat(a, first, axis=0) for a in (above, above * y[order, None]))
                rest = weight[:, None] - n
                found = np.where((n > 0) & (rest > 0) & usable[:, flags], part**2 / np.maximum(n, 1e-300) + (sums[:, None] - part) ** 2 / np.maximum(rest, 1e-300), -1)
                top, k = found.max(axis=1), found.argmax(axis=1)
                better = top > most
                most[better], chosen[better], border[better] = top[better], flags[k[better]], low[flags[k[better]]]
            for f, order in sorted_by.items():
                mine = order[(at[order] >= 0) & usable[at[order], f]]
                if len(mine) < 2:
                    continue
                mine = mine[np.argsort(at[mine].astype(np.uint16) if width < 1 << 16 else at[mine], kind="stable")]
                node, v = at[mine], x[mine, f]
                ends = np.flatnonzero((node[1:] == node[:-1]) & (v[1:] > v[:-1]))
                if not len(ends):
                    continue
                found = _purity(node, y[mine], w[mine], classes)[ends]
                some, _ = _runs(node[ends])
                top = np.maximum.reduceat(found, some)
                of = node[ends][some]
                where = np.flatnonzero(found == np.repeat(top, np.diff(np.append(some, len(ends)))))
                where = where[_runs(node[ends][where])[0]]
                better = top > most[of]
                of, where = of[better], ends[where[better]]
                middle = v[where] / 2 + v[where + 1] / 2
                most[of], chosen[of], border[of] = top[better], f, np.where(middle < v[where + 1], middle, v[where])
        split = chosen >= 0
        below = np.where(split, nodes + 2 * (np.cumsum(split) - 1), 0)
        nodes += 2 * int(split.sum())
        for part, new in zip((feature, threshold, child, value), (np.maximum(chosen, 0), border, below, guess), strict=True):
            part.append(new)
        if not split.any():
            break
        node = at[live]
        right = x[live, np.maximum(chosen[node], 0)] > border[node]
        at[live] = np.where(split[node], 2 * (np.cumsum(split) - 1)[node] + right, -1)
        width = 2 * int(split.sum())
        kept = at >= 0
        sorted_by = {f: order[kept[order]] for f, order in sorted_by.items()}
    return {name: np.concatenate(part).astype(kind) for (name, kind), part in zip(ARRAYS.items(), (feature, threshold, child, value), strict=True)}


class Forest(Estimator):
    """Fits ``trees`` trees on ``features``; each draws about ``tree_rows`` of the rows with replacement, or as many as there are.

    ``classes`` tells labels numbered from 0 from plain numbers. A node tries the square root of the number of features
    for classes and every feature for numbers.
    """

    def __init__(self, label: str, *, classes: bool, trees: int, depth: int, tree_rows: int, weight: str | None = None, seed: int = 42):
        super().__init__()
        self.label, self.classes, self.trees, self.depth, self.tree_rows, self.weight, self.seed = label, classes, trees, depth, tree_rows, weight, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        trees, classes, depth, seed = self.trees, self.classes, self.depth, self.seed
        rate = min(1.0, self.tree_rows / max(dataset.count(), 1))
        weight = F.col(self.weight) if self.weight else F.lit(1.0)
        rows = dataset.select(vector_to_array("features", "float32").alias("x"), F.col(self.label).cast("double").alias("y"), weight.cast("double").alias("w"))

        def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            draw = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for batch in batches:
                if not len(batch):
                    continue
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                y, w = batch.column("y").to_numpy(), batch.column("w").to_numpy()
                for start in range(0, trees, TOGETHER):
                    parts = []
                    for tree in range(start, min(trees, start + TOGETHER)):
                        mine, times = np.unique(draw.integers(len(batch), size=draw.poisson(rate * len(batch))), return_counts=True)
                        if len(mine):
                            parts.append({"tree": tree, "x": x[mine].tobytes(), "y": y[mine].tobytes(), "w": (w[mine] * times).tobytes()})
                    if parts:
                        yield pa.RecordBatch.from_pylist(parts, schema=pa.schema([("tree", pa.int32()), ("x", pa.binary()), ("y", pa.binary()), ("w", pa.binary())]))

        def grown(table: pa.Table) -> pa.Table:
            tree = table.column("tree")[0].as_py()
            x, y, w = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=kind) for c, kind in (("x", np.float32), ("y", np.float64), ("w", np.float64)))
            x, kinds = x.reshape(len(y), -1), int(y.max()) + 1 if classes else 0
            tried = max(1, int(np.ceil(np.sqrt(x.shape[1])))) if classes else x.shape[1]
            found = grow_tree(x, y.astype(np.int64) if classes else y, w, kinds, tried, depth, np.random.default_rng([seed, tree, 1]))
            return pa.table({"tree": pa.array([tree], pa.int32())} | {name: pa.array([a.tobytes()], pa.binary()) for name, a in found.items()})

        sets = rows.mapInArrow(drawn, "tree int, x binary, y binary, w binary").repartition(trees, "tree")
        return ForestModel(sets.groupBy("tree").applyInArrow(grown, TREE).collect(), classes)


class ForestModel(Model, MLReadable, MLWritable):
    """Fitted trees; ``transform`` adds ``prediction``: the class that most trees name (the first of several), or the mean of their numbers."""

    def __init__(self, trees: list, classes: bool):
        super().__init__()
        self.classes, self.trees = classes, [[np.frombuffer(t[name], dtype=kind) for name, kind in ARRAYS.items()] for t in sorted(trees)]

    @property
    def totalNumNodes(self) -> int:
        return sum(len(child) for _, _, child, _ in self.trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, classes = self.trees, self.classes
        kinds = int(max(value.max() for *_, value in trees)) + 1 if classes else 1

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy().reshape(len(features), -1)
            every, votes = np.arange(len(x)), np.zeros((len(x), kinds))
            for feature, threshold, child, value in trees:
                node, moving = np.zeros(len(x), dtype=np.int64), every
                while len(moving):
                    here = node[moving]
                    below = child[here]
                    inner = below > 0
                    moving, here = moving[inner], here[inner]
                    node[moving] = below[inner] + (x[moving, feature[here]] > threshold[here])
                if classes:
                    votes[every, value[node].astype(np.int64)] += 1
                else:
                    votes[:, 0] += value[node]
            return pa.array(votes.argmax(axis=1).astype(np.float64) if classes else votes[:, 0] / len(trees))

        return dataset.withColumn("prediction", predict(vector_to_array("features", "float32")))

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader()


class ForestWriter(DefaultParamsWriter):
    """Stores a forest as the stage of a pipeline: its settings, and a table with a row per tree."""

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, {"classes": self.instance.classes})
        rows = [(i, *[a.tobytes() for a in tree]) for i, tree in enumerate(self.instance.trees)]
        self.sparkSession.createDataFrame(rows, TREE).coalesce(1).write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = SparkSession.active()
        about = DefaultParamsReader.loadMetadata(path, spark)
        model = ForestModel(spark.read.parquet(f"{path}/trees").collect(), about["classes"])
        return model._resetUid(about["uid"])
