"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The model learns its weights by follow-the-regularised-leader with elastic-net penalties from a bounded
sample of labelled texts, and its inverse document frequencies from all of them. A temperature fitted on
held-back sample rows turns its scores into probabilities.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.llm.samples import sample_each_label

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
ORDERS = (2, 3)
#: Term frequencies are shares of a text's n-grams; this brings the features near one.
SCALE = 50.0
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space where it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams of texts: an array with one row per n-gram order, text ends, letter counts.

    Row k counts the n-grams of ``ORDERS[k]`` characters. A text's n-grams are those that end in it; each text starts behind two spaces, so none spans two.
    """
    joined = "  ".join(["", *texts])
    chars = folded_letters()[np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")]
    ends = np.cumsum([len(t) + 2 for t in texts])
    letters = np.add.reduceat(chars != 32, np.r_[0, ends[:-1]])
    out = np.zeros((len(ORDERS), len(chars)), dtype=np.uint16)
    code = chars.copy()
    for row in range(len(ORDERS)):
        code[1:] = code[:-1] * np.uint32(2654435761) + chars[1:] * np.uint32(2246822519)
        out[row] = (code * np.uint32(3266489917)) >> np.uint32(32 - BUCKET_BITS)
    return out, ends, letters


@dataclass
class LanguageModel:
    """Weights by language and n-gram bucket, with the inverse document frequencies multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated probabilities by text and language, and each text's number of letters."""
        grams, ends, letters = gram_buckets(texts)
        starts = np.r_[0, ends[:-1]]
        total = np.stack([sum(np.add.reduceat(w[row], starts) for row in grams) for w in self.weights], axis=1)
        share = SCALE / (len(ORDERS) * np.diff(np.r_[0, ends]))
        return softmax((total * share[:, None] + self.bias) / self.temperature), letters


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(df: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, and the number of texts; counted over all rows."""

    def run(batches):
        counts, texts = np.zeros(BUCKETS, dtype=np.int64), 0
        import pyarrow as pa

        from shelfscope.llm.arrow_columns import slices

        for batch in batches:
            for part in slices(batch, text):
                values = [t or "" for t in part.column(0).to_pylist()]
                grams, ends, _ = gram_buckets(values)
                start = 0
                for end in ends.tolist():
                    seen = np.zeros(BUCKETS, dtype=bool)
                    seen[grams[:, start:end]] = True
                    counts += seen
                    start = end
                texts += len(values)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-1, seen].astype(np.int32)), pa.array(np.r_[texts, counts[seen]])], names=["bucket", "texts"]
        )

    summed = df.select(text).mapInArrow(run, "bucket int, texts bigint").groupBy("bucket").agg(F.sum("texts"))
    out, total = np.zeros(BUCKETS, dtype=np.int64), 0
    for bucket, n in summed.collect():  # one row per bucket at most
        if bucket < 0:
            total = n
        else:
            out[bucket] = n
    return out, total


def fit_language_model(
    df: DataFrame, key: str, text: str, label: str, rows_per_language: int = 600, epochs: int = 3,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.02,
) -> LanguageModel | None:
    """Learn to tell the values of ``label`` from the texts; None when no row has a label.

    About ``rows_per_language`` labelled rows of each language are fitted, whole texts each, which
    bounds the driver's memory; document frequencies cover every labelled row. A fifth of the fitted
    rows is held back to choose the temperature. Texts without letters teach nothing.
    """
    labelled = df.where(F.col(label).isNotNull() & F.col(text).isNotNull())

    def features():
        def count(column):
            grams, ends, letters = gram_buckets(column.to_pylist())
            buckets, shares = [], []
            for start, end, n in zip(np.r_[0, ends[:-1]], ends, letters, strict=True):
                found, times = np.unique(grams[:, start:end], return_counts=True)
                buckets.append(found.astype(np.int32) if n else found[:0].astype(np.int32))
                shares.append(times / times.sum() if n else np.zeros(0))
            return [buckets, shares]

        return count

    sample = sample_each_label(labelled.select(key, text, label), key, label, rows_per_language)
    rows = with_arrow_columns(sample, text, "buckets array<int>, shares array<double>", features, keep=[key, label])
    table = rows.toArrow().sort_by([(key, "ascending")])
    names = table.column(label).to_pylist()
    languages = sorted(set(names))
    if not languages:
        return None
    frequency, texts = document_frequencies(labelled, text)
    idf = np.log((1 + texts) / (1 + frequency)) + 1
    number = {name: i for i, name in enumerate(languages)}
    examples = [
        (np.asarray(b, dtype=np.int64), SCALE * np.asarray(s) * idf[b], number[name])
        for b, s, name in zip(table.column("buckets").to_pylist(), table.column("shares").to_pylist(), names, strict=True)
        if b
    ]
    order = np.random.default_rng(0).permutation(len(examples))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    weights, bias = follow_the_leader([examples[i] for i in used], len(languages), epochs, rate, l1, l2)
    scores = np.array([x @ weights[b] + bias for b, x, _ in (examples[i] for i in held)]).reshape(len(held), len(languages))
    truth = np.array([examples[i][2] for i in held], dtype=np.int64)
    temperature = calibrate(scores, truth)
    return LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None]).T), bias, temperature)


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int, rate: float, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over sparse examples with a learning rate per weight; most weights stay zero."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        pull = np.where(at == BUCKETS, 0.0, l1)[..., None] if isinstance(at, np.ndarray) else l1
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - pull, 0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for buckets, x, truth in examples:
            at, value = np.append(buckets, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            error = softmax(value @ w)
            error[truth] -= 1
            gradient = value[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    w = weights(np.arange(BUCKETS + 1))
    return w[:BUCKETS], w[BUCKETS]


def calibrate(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows that were not fitted; 1 without such rows."""
    if not len(truth):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def identify_languages(
    df: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language of each whole text and its probability.

    Texts that are null or have no letter get ``und`` and 0, as do all texts when there is no model.
    Equal texts get equal results. ``keep`` names the columns to carry along; columns of ``df`` with
    one of the two names are replaced.
    """

    def make():
        def predict(column):
            texts = [t or "" for t in column.to_pylist()]
            if model is None:
                return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
            p, letters = model.probabilities(texts)
            best = p.argmax(axis=1)
            names = [model.languages[i] if n else UNDETERMINED for i, n in zip(best, letters, strict=True)]
            return [names, np.where(letters > 0, p.max(axis=1), 0.0)]

        return predict

    return with_arrow_columns(df, text, "lang_pred string, score double", make, keep)
