"""Benchmark decontamination by greedy string tiling.

A document that shares a few consecutive words with a test item is tiled with it: the longest common run
of words not yet covered is marked, again and again, down to a minimum length. The marked share of the
item tells whether the document gives it away, even when its passages come in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import unused_names, with_arrow_columns
from shelfscope.llm.word_hashes import ALPHANUMERIC, hash_words, window_hashes

LEAKS = "array<struct<item_id:bigint,covered:int,words:int>>"
BLOCK_ITEMS = 50_000
#: Scripts that put no spaces between words, and the bytes that begin their characters in UTF-8.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
UNSPACED_LEADS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def text_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts and where each text's end; in scripts without spaces each character is a word."""
    data = texts.buffers()[2]
    if data is not None and UNSPACED_LEADS[np.frombuffer(data, dtype=np.uint8)].any():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return hash_words(texts, ALPHANUMERIC)


def longest_common_run(a: np.ndarray, b: np.ndarray, least: int, most: int) -> int:
    """The length of the longest run of words in both, if it is within the limits; else 0."""
    low, high = least - 1, most
    while low < high:
        middle = (low + high + 1) // 2
        if np.isin(window_hashes(a, middle), window_hashes(b, middle)).any():
            low = middle
        else:
            high = middle - 1
    return low if low >= least else 0


def tiled_words(document: np.ndarray, item: np.ndarray, least: int) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``document``; both are word hashes."""
    a, b = document.copy(), item.copy()
    fresh, covered, length = 0, 0, min(len(a), len(b))
    while length := longest_common_run(a, b, least, length):
        hashes, wanted = window_hashes(a, length), window_hashes(b, length)
        order = np.argsort(hashes, kind="stable")
        at = np.searchsorted(hashes[order], wanted)
        for start in np.flatnonzero(np.isin(wanted, hashes)).tolist():
            run = b[start : start + length].copy()
            for place in order[at[start] :].tolist():
                if hashes[place] != wanted[start]:
                    break
                if (a[place : place + length] == run).all():  # false once a part of either is marked
                    # Marked words become small numbers that occur once.
                    b[start : start + length] = np.arange(fresh, fresh + length)
                    a[place : place + length] = np.arange(fresh + length, fresh + 2 * length)
                    fresh += 2 * length
                    covered += length
                    break
    return covered


class TestItems:
    """Test items as word hashes, with an index of their runs of ``least`` words and one of the shorter items."""

    def __init__(self, items: list[tuple[int, str]], least: int, share: float):
        self.least, self.share = least, share
        words, ends = text_words(pa.array([text for _, text in items], pa.string()))
        split = np.split(words, ends[:-1]) if items else []
        self.items = [(item_id, w) for (item_id, _), w in zip(items, split, strict=True) if len(w) >= least]
        seeds = [window_hashes(w, least) for _, w in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[seeds >> np.uint64(44)] = True
        #: By length and hash, the ids of the items that are shorter than a run.
        self.short: dict[int, dict[int, list[int]]] = {}
        for (item_id, _), w in zip(items, split, strict=True):
            if 0 < len(w) < least:
                self.short.setdefault(len(w), {}).setdefault(int(window_hashes(w, len(w))[0]), []).append(item_id)

    def leaks(self, texts: pa.StringArray) -> list[list[dict[str, int]]]:
        """The items that each text covers to the threshold."""
        out: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        words, ends = text_words(texts)
        hashes = window_hashes(words, self.least)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        first, last = (np.searchsorted(self.seeds, hashes[at], side) for side in ("left", "right"))
        text = np.searchsorted(ends, at, side="right")
        shared = {
            (t, i)
            for t, a, b in zip(text.tolist(), first.tolist(), last.tolist(), strict=True)
            for i in self.owner[a:b].tolist()
        }
        for t, i in sorted(shared):
            item_id, item = self.items[i]
            covered = tiled_words(words[ends[t - 1] if t else 0 : ends[t]], item, self.least)
            if covered >= self.share * len(item):
                out[t].append({"item_id": item_id, "covered": covered, "words": len(item)})
        for length, items in self.short.items():
            for t, found in self.whole_runs(words, ends, length, items):
                out[t] += [{"item_id": item_id, "covered": length, "words": length} for item_id in items[found]]
        return out

    @staticmethod
    def whole_runs(words: np.ndarray, ends: np.ndarray, length: int, items: dict[int, list[int]]) -> list[tuple[int, int]]:
        """Each text, once, with each of the hashes in ``items`` that one of its runs of ``length`` words has."""
        hashes = window_hashes(words, length)
        at = np.flatnonzero(np.isin(hashes, np.array(list(items), dtype=np.uint64)))
        text = np.searchsorted(ends, at, side="right")
        inside = at + length <= ends[text]
        pairs = np.unique(np.stack([text[inside].astype(np.uint64), hashes[at[inside]]]), axis=1)
        return list(zip(*pairs.tolist(), strict=True))


def item_blocks(tests: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks that a task can hold, read one partition at a time."""
    block: list[tuple[int, str]] = []
    for row in tests.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(key, F.lower(text)).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            yield block
            block = []
    yield block


def find_leaks(
    df: DataFrame, tests: DataFrame, text: str = "text", test_key: str = "item_id", test_text: str = "text",
    least_run: int = 5, share: float = 0.5, keep: list[str] | None = None,
) -> DataFrame:
    """Add ``leaks``: the test items of which a whole text covers at least ``share`` of the words.

    Words are runs of ASCII letters and digits and of any other characters beyond ASCII, in any case, so
    punctuation and line breaks do not hide a passage. In scripts without spaces, such as Chinese, Japanese
    and Thai, each character is a word. Only runs of ``least_run`` words or more count; an item with fewer
    words matches where a text has all of them in a row. Null texts and items hold no words; repeated rows are
    judged alike. Test sets beyond ``BLOCK_ITEMS`` items take one pass over the documents per block.
    ``keep`` names the columns to carry along; a column of ``df`` named ``leaks`` is replaced.
    """
    names = [c for c in (df.columns if keep is None else keep) if c.lower() != "leaks"]
    element = pa.struct([("item_id", pa.int64()), ("covered", pa.int32()), ("words", pa.int32())])
    lowered, earlier = unused_names(df, 2)
    found = df.select(F.lower(text).alias(lowered), *names).withColumn("leaks", F.array().cast(LEAKS))
    for block in item_blocks(tests, test_key, test_text):

        def make(block=block):
            items = TestItems(block, least_run, share)
            return lambda column: [pa.array(items.leaks(column), type=pa.list_(element))]

        found = with_arrow_columns(found.withColumnRenamed("leaks", earlier), lowered, f"leaks {LEAKS}", make)
        found = found.withColumn("leaks", F.concat(earlier, "leaks")).drop(earlier)
    return found.select(*names, "leaks")
