"""Logistic regression for many yes-or-no targets at once.

All targets share every pass over the rows. A pass sums each target's loss, slopes and curvature, which fit into a
small table whatever the number of rows, and Newton's method takes the next step from them. Curvature costs the most and
changes little near the optimum, so most passes leave it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MOST_STEPS = 1000
#: A fit over all rows starts from one over about this many of them, after at most so many steps.
START_ROWS = 40_000
START_STEPS = 30
#: A fit has converged when the next step would lower the loss by less than this share of it.
PRECISE = 1e-12


@dataclass
class Logistic:
    """Per target (row) and feature: centre, scale and coefficient; missing features count as the centre."""

    centre: np.ndarray
    scale: np.ndarray
    coefficient: np.ndarray
    intercept: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The probability of 1 for each row and target."""
        slope = self.coefficient / self.scale
        margins = self.intercept - (self.centre * slope).sum(axis=1) + np.nan_to_num(x) @ slope.T + np.isnan(x) @ (self.centre * slope).T
        return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


def _matrices(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    whole = [rows.column(c) for c in ("features", "labels")]
    flat = [(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c).flatten() for c in whole]
    return tuple(c.to_numpy(zero_copy_only=False).reshape(len(rows), -1) for c in flat)


def _some(train: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """About this share of the rows."""
    return _matrices(train.sample(share, seed=1).toArrow())


def _sums(train: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what ``measure`` gives per target. ``train`` has ``features`` and ``labels``: per target 0, 1, or -1 for a row it leaves out."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                x, y = _matrices(batch)
                found = measure(x, y) if found is None else found + measure(x, y)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"target": pa.array(range(len(found)), pa.int32()), "sums": pa.array(list(found), pa.list_(pa.float64()))})

    def whole(parts: pa.Table) -> pa.Table:
        sums = np.sum(parts.column("sums").to_pylist(), axis=0)
        return pa.table({"target": parts.column("target")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    kinds = "target int, sums array<double>"
    return np.array([r.sums for r in sorted(train.mapInArrow(part, kinds).groupBy("target").applyInArrow(whole, kinds).collect())])


def fit_logistic(train: DataFrame, used: np.ndarray, scaled: np.ndarray, around: Sequence[float]) -> Logistic:
    """Class-balanced fits with an L2 penalty of strength 1 on the coefficients of standardised features.

    ``used`` tells per target which features it may see, ``scaled`` which features are standardised, and ``around`` is a
    value near each feature's mean, which keeps the sums precise. Every target needs rows of both classes.
    """
    targets, width = used.shape
    around = np.asarray(around)

    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z, mine = np.nan_to_num(x - around), (y >= 0).T.astype(np.float64)
        return np.hstack([mine.sum(axis=1)[:, None], (y == 1).sum(axis=0)[:, None], mine @ ~np.isnan(x), mine @ z, mine @ (z * z)])

    first = _sums(train, moments)
    n, ones = first[:, 0], first[:, 1]
    known, total, squares = np.split(first[:, 2:], 3, axis=1)
    mean = total / np.maximum(known, 1)
    deviation = np.sqrt(np.maximum(squares / np.maximum(known, 1) - mean**2, 0))
    centre, scale = np.where(scaled, mean + around, 0.0), np.where(scaled & (deviation > 1e-9), deviation, 1.0)
    weight = np.stack([n / (2 * (n - ones)), n / (2 * ones), np.zeros(targets)], axis=1)  # the last one is for label -1
    # From features less ``around`` (and a 1 for the intercept) to each target's standardised ones.
    to_own = np.zeros((targets, width + 1, width + 1))
    to_own[:, range(width), range(width)] = used / scale
    to_own[:, :width, -1] = used * (around - centre) / scale
    to_own[:, -1, -1] = 1

    def sums_at(at: np.ndarray, curved: bool) -> Callable:
        raw = np.einsum("tij,ti->tj", to_own, at)

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z, sums = np.hstack([x - around, np.ones((len(x), 1))]), []
            gaps = [(i, np.isnan(x[:, i])) for i in np.flatnonzero(np.isnan(x).any(axis=0))]
            for t in range(targets):
                for i, gap in gaps:
                    z[gap, i] = centre[t, i] - around[i]
                margin, w = z @ raw[t], weight[t][y[:, t]]
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                loss = (w * (np.logaddexp(0, margin) - y[:, t] * margin)).sum()
                curve = (z.T @ (z * (w * p * (1 - p))[:, None])).ravel() if curved else []
                sums.append(np.concatenate([[loss], z.T @ (w * (p - y[:, t])), curve]))
            return np.array(sums)

        return measure

    penalty = np.append(np.ones(width), 0.0)

    def descend(add_up: Callable[[Callable], np.ndarray], start: np.ndarray, steps: int) -> np.ndarray:
        """Newton's method from ``start``; a curvature is kept for as long as it brings each target nearer at a good rate."""
        best, trial, step, curve = start.copy(), start.copy(), np.zeros_like(start), np.zeros_like(to_own)
        least, left, done, curved = np.full(targets, np.inf), np.full(targets, np.inf), np.zeros(targets, dtype=bool), True
        for _ in range(steps):
            sums, slow = add_up(sums_at(trial, curved)), False
            for t in np.flatnonzero(~done):
                loss = sums[t][0] + (penalty * trial[t] ** 2).sum() / 2
                if loss > least[t] * (1 + 1e-12):
                    step[t] /= 2  # too far: the loss has grown
                    slow = True
                else:
                    slope = to_own[t] @ sums[t][1 : width + 2] + penalty * trial[t]
                    if curved:
                        curve[t] = to_own[t] @ sums[t][width + 2 :].reshape(width + 1, -1) @ to_own[t].T + np.diag(penalty + 1e-12)
                    best[t], least[t], step[t] = trial[t], loss, -np.linalg.solve(curve[t], slope)
                    gain = -slope @ step[t] / 2
                    done[t] = gain < PRECISE * max(loss, 1.0)
                    slow |= not done[t] and gain > left[t] / 10
                    left[t] = gain
                trial[t] = best[t] if done[t] else best[t] + step[t]
                done[t] |= np.abs(step[t]).max() < 1e-12
            if done.all():
                break
            curved = slow
        return best

    # A few rows lead near the optimum, so that few passes over all rows are left.
    x, y = _some(train, min(1.0, START_ROWS / max(n.max(), 1)))
    share = len(x) / max(n.max(), 1)
    near = descend(lambda measure: measure(x, y) / share, np.zeros((targets, width + 1)), START_STEPS)
    best = descend(lambda measure: _sums(train, measure), near, MOST_STEPS)
    return Logistic(centre, scale, best[:, :-1] * used, best[:, -1])
