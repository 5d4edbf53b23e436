"""URL filtering against a sorted array of rule digests that tasks map into memory.

A rule is a host followed by a path prefix, such as ``example.com/ads/``. It fits its host and every
subdomain when the URL's path starts with the rule's path; the longest fitting rule decides.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.arrow_columns import with_arrow_columns
from shelfscope.session import scratch_dir

VERDICTS = ("host", "allow", "block")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLACE = re.compile(r"([^/?#]*)([^?#]*)")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host after the first ``://``, with A-Z lower-cased, and the path; both empty without ``://``."""
    host, path = PLACE.match((url or "").partition("://")[2]).groups()
    return host.translate(LOWER), path


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """Lay out ``(rule, verdict)`` pairs for ``RuleFile``; a rule given twice keeps its last verdict.

    The entries are the rules and, so that most hosts are dismissed by one look-up, their bare
    hosts. Layout: entry count, count of distinct path lengths, most labels of a host, then sorted digests,
    text ends, path lengths, verdicts and the texts themselves.
    """
    entries: dict[bytes, int] = {}
    lengths, labels = set(), 0
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not slash or not host:
            raise ValueError(f"a rule is a host and a path that starts with '/': {rule!r}")
        entries.setdefault(host.lower().encode(), 0)
        entries[(host.lower() + slash + path).encode()] = VERDICTS.index(verdict)
        lengths.add(len(path) + 1)
        labels = max(labels, host.count(".") + 1)
    ordered = sorted((xxhash.xxh64_intdigest(text), text) for text in entries)
    texts = [text for _, text in ordered]
    return b"".join([
        np.array([len(texts), len(lengths), labels], "<i8").tobytes(),
        np.array([key for key, _ in ordered], "<u8").tobytes(),
        np.cumsum([len(t) for t in texts], dtype="<i8").tobytes(),
        np.array(sorted(lengths), "<i8").tobytes(),
        np.array([entries[t] for t in texts], "u1").tobytes(),
        *texts,
    ])


def publish(spark: SparkSession, content: bytes) -> str:
    """Write ``content`` to the shared scratch folder and have Spark copy it to every executor.

    Returns the name under which ``SparkFiles`` finds it. Executors that join later fetch it too.
    """
    name = f"rules-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir(spark).rstrip('/')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class RuleFile:
    """The digests and texts of a rule file, mapped into memory and shared by an executor's tasks."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype="u1", mode="r")
        n, n_lengths, self.labels = (int(x) for x in raw[:24].view("<i8"))
        at = 24
        self.keys = raw[at : (at := at + 8 * n)].view("<u8")
        self.ends = raw[at : (at := at + 8 * n)].view("<i8")
        self.path_lengths = raw[at : (at := at + 8 * n_lengths)].view("<i8").tolist()
        self.verdicts = raw[at : (at := at + n)]
        self.texts = raw[at:]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The entry of each text, or -1: binary search by digest, then comparison of the text itself."""
        found = np.full(len(texts), -1, dtype=np.int64)
        if not len(self.keys) or not texts:
            return found
        wanted = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), dtype=np.uint64, count=len(texts))
        at = np.searchsorted(self.keys, wanted)
        open_ = np.arange(len(texts))
        while len(open_):  # more than one turn only where stored digests collide
            open_ = open_[at[open_] < len(self.keys)]
            open_ = open_[self.keys[at[open_]] == wanted[open_]]
            same = np.fromiter((self.text(at[i]) == texts[i] for i in open_), dtype=bool, count=len(open_))
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return found

    def text(self, entry: int) -> bytes:
        start = self.ends[entry - 1] if entry else 0
        return self.texts[start : self.ends[entry]].tobytes()

    def judge(self, places: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for each host and path."""
        suffixes, owner = [], []
        for i, (host, _) in enumerate(places):
            # No rule fits a longer end of the host than the rule with the most labels.
            ends = host.rsplit(".", self.labels)[-self.labels :] if host and self.labels else []
            suffixes += [".".join(ends[k:]) for k in range(len(ends))]
            owner += [i] * len(ends)
        known = np.flatnonzero(self.find([s.encode() for s in suffixes]) >= 0)
        tried, whose = [], []
        for k in known:
            path = places[owner[k]][1]
            for length in self.path_lengths:
                if length > len(path):
                    break
                tried.append((suffixes[k] + path[:length]).encode())
                whose.append(owner[k])
        out: list[tuple[str | None, str | None]] = [(None, None)] * len(places)
        for i, text, entry in zip(whose, tried, self.find(tried), strict=True):
            rule = text.decode()
            if entry >= 0 and self.verdicts[entry] and len(rule) > len(out[i][0] or ""):
                out[i] = rule, VERDICTS[self.verdicts[entry]]
        return out


def filter_urls(df: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``df``.

    ``rules`` are ``(rule, 'allow' | 'block')`` pairs: a curated list that the driver lays out once;
    tasks keep it on disk and read the pages that searches touch, so its size is not bound by memory.
    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and
    the path from there to ``?``, ``#`` or the end. A null URL, or one without ``://``, has an empty
    host and path. Rows that no rule fits get a null ``rule`` and the ``default`` verdict. Repeated
    rows are judged alike; columns of ``df`` with one of the four names are replaced.
    """
    name = publish(df.sparkSession, digest_file(rules))

    def make():
        file = RuleFile(SparkFiles.get(name))

        def judge(column):
            places = [host_and_path(address) for address in column.to_pylist()]
            judged = file.judge(places)
            return [
                [host for host, _ in places],
                [path for _, path in places],
                [rule for rule, _ in judged],
                [verdict or default for _, verdict in judged],
            ]

        return judge

    return with_arrow_columns(df, url, "host string, path string, rule string, verdict string", make)
