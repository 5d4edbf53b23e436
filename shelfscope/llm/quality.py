"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text, and a few pairs of features, has a lookup table of log-odds. Shallow trees
boosted in turn over the features fill the tables, so a score is a sum of table entries that can be read
off and explained.
"""

from __future__ import annotations

import operator
import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.llm.samples import sample_rows

FEATURES = (
    "log_chars", "upper_share", "digit_share", "space_share", "punctuation_share", "symbol_share",
    "word_length", "repeat_share", "distinct_share",
)
BINS, PAIR_BINS, PAIRS = 32, 8, 6
OTHER, LOWER, UPPER, DIGIT, SPACE, PUNCTUATION = range(6)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point; marks and letters without case count as lower-case letters."""
    kinds = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Zl": SPACE, "Zp": SPACE}
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for c in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(c))
        table[c] = kinds.get(category, LOWER if category[0] in "LM" else OTHER)
    table[[ord(c) for c in "\t\n\v\f\r"]] = SPACE
    table[[ord(c) for c in ".,;:?'\"()-"]] = PUNCTUATION
    return table


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text, one column per entry of ``FEATURES``; an empty text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    full = [i for i, t in enumerate(texts) if t]
    if not full:
        return out
    kinds = character_kinds()[np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")]
    sizes = np.array([len(texts[i]) for i in full])
    starts = np.cumsum(sizes) - sizes
    count = [np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)]
    words = [texts[i].split() for i in full]
    n_words = np.maximum(1, [len(w) for w in words])
    out[full] = np.column_stack([
        np.log1p(sizes),
        count[UPPER] / np.maximum(1, count[UPPER] + count[LOWER]),
        count[DIGIT] / sizes,
        count[SPACE] / sizes,
        count[PUNCTUATION] / sizes,
        count[OTHER] / sizes,
        (sizes - count[SPACE]) / n_words,
        np.array([sum(map(operator.eq, w, w[1:])) for w in words]) / n_words,
        np.array([len(set(w)) for w in words]) / n_words,
    ])
    return out


@dataclass
class AdditiveModel:
    """Log-odds tables by bin of one feature, and by coarse bins of a pair of features."""

    edges: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    intercept: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins, coarse = binned(features, self.edges), binned(features, self.coarse_edges)
        total = self.intercept + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[coarse[a], coarse[b]]
        return sigmoid(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T, strict=True)]


def leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def tree_1d(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over ordered bins, given each bin's gradient and weight sums."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    g, w = gradient.sum(), weight.sum()
    out = np.full(len(gradient), leaf(g, w))
    if depth and len(gradient) > 1:
        gain = leaf(left_g, left_w) * left_g + leaf(g - left_g, w - left_w) * (g - left_g)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > leaf(g, w) * g + 1e-9:
            out[:cut] = tree_1d(gradient[:cut], weight[:cut], depth - 1)
            out[cut:] = tree_1d(gradient[cut:], weight[cut:], depth - 1)
    return out


def tree_2d(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut in each of two features, and its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corner = lambda x: (
        x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1], x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1]
    )
    leaves = [leaf(a, b) for a, b in zip(corner(g), corner(w), strict=True)]
    gain = sum(v * a for v, a in zip(leaves, corner(g), strict=True))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = (v[i, j] for v in leaves)
    return out, float(gain[i, j])


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> AdditiveModel:
    """Boost the features' tables in turn, then those of the pairs that explain most of what remains."""
    quantiles = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in features.T]
    edges, coarse_edges = quantiles(BINS), quantiles(PAIR_BINS)
    bins, coarse = binned(features, edges), binned(features, coarse_edges)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(labels), intercept)
    tables = np.zeros((len(FEATURES), BINS))

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for f, at in enumerate(bins):
            step = rate * tree_1d(*sums(at, BINS))
            tables[f] += step
            total += step[at]

    grid = (PAIR_BINS, PAIR_BINS)
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(len(FEATURES)), 2)}
    fitted = lambda at: tree_2d(*(x.reshape(grid) for x in sums(at, PAIR_BINS**2)))
    pairs = sorted(cells, key=lambda pair: -fitted(cells[pair])[1])[:PAIRS]
    pair_tables = np.zeros((len(pairs), *grid))
    for _ in range(rounds // 3):
        for k, pair in enumerate(pairs):
            step = rate * fitted(cells[pair])[0]
            pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(edges, coarse_edges, intercept, tables, pairs, pair_tables)


def fit_quality_model(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 12_000
) -> AdditiveModel | None:
    """Learn ``label`` (0 or 1) from the texts of about ``rows`` labelled rows; None when there are none.

    ``rows`` bounds the driver's memory: each row is nine numbers there. Null and other labels are
    left out; labels without a text teach nothing.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("_label"))
    # `rows` keys at most, save for chance, so the broadcast stays small at any size.
    sample = df.select(key, text).join(F.broadcast(sample_rows(known, key, rows)), key)
    make = lambda: lambda column: [list(text_features([t or "" for t in column.to_pylist()]))]
    table = with_arrow_columns(sample, text, "features array<double>", make, keep=[key, "_label"]).toArrow()
    if not table.num_rows:
        return None
    table = table.sort_by([(key, "ascending"), ("_label", "ascending")])
    return fit_additive(np.array(table.column("features").to_pylist()), table.column("_label").to_numpy())


def score_quality(
    df: DataFrame, model: AdditiveModel | None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a whole text is of good quality, and ``predicted``, 1 from 0.5 on.

    A null text scores as an empty one, equal texts score alike, and without a model every score is
    0.5. ``keep`` names the columns to carry along; columns of ``df`` with one of the two names are
    replaced.
    """

    def make():
        def score(column):
            texts = [t or "" for t in column.to_pylist()]
            scores = model.score(text_features(texts)) if model else np.full(len(texts), 0.5)
            return [scores, (scores >= 0.5).astype(np.int32)]

        return score

    return with_arrow_columns(df, text, "score double, predicted int", make, keep)
