"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at least 0.8. Such sets share an
n-gram among the rarest fifth of each, so documents meet by joining on those prefixes, are thinned by
bounds on length, position and suffix, and each remaining pair is verified once on the full sets.

Documents with equal sets are one class from the start. In large groups every class first meets a few
leaders; only classes that are still in different components are then compared pair by pair, so a large
group of near copies costs a multiple of its size and not its square, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import slices
from shelfscope.llm.components import connected_components
from shelfscope.llm.word_hashes import hash_words, scramble, window_hashes
from shelfscope.session import cut_lineage

WORDS = 5
LEADERS = 8
#: N-grams that a task counts before it reports the repeated ones, and the most that are ordered by count.
COUNTED_AT_ONCE, ORDERED = 4_000_000, 200_000
#: 64-bit words of parities that bound how much two sets differ.
PARITY_WORDS = 16


def shingle_sets(column: pa.StringArray) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    words, ends = hash_words(column)
    grams = scramble(window_hashes(words, WORDS))
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= WORDS:
            own = np.sort(grams[start : end - WORDS + 1])
            own = own[np.r_[True, own[1:] != own[:-1]]]
        elif end > start:
            own = scramble(window_hashes(words[start:end], end - start) + np.uint64(end - start))
        else:
            own = grams[:0]
        out.append(own)
        start = end
    return out


def set_digest(grams: np.ndarray) -> int:
    """A 64-bit digest of a set; among ten billion different sets about three pairs share one."""
    mixed = scramble(grams * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(len(grams)))
    return int(scramble(np.add.reduce(mixed, keepdims=True)).view(np.int64)[0])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and digest, and now and then the n-grams that recur in different sets."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int32()), ("cls", pa.int64()), ("grams", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
    ])
    gathered: dict[int, np.ndarray] = {}
    held = 0

    def repeated() -> pa.RecordBatch:
        grams, counts = np.unique_counts(np.concatenate([*gathered.values(), np.zeros(0, dtype=np.uint64)]))
        often = counts > 1
        row = [[None], [None], [None], [grams[often].view(np.int64)], [counts[often].astype(np.int32)]]
        return pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            digests = [set_digest(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()), pa.array(digests, pa.int64()),
                pa.nulls(len(sets), schema.field("grams").type), pa.nulls(len(sets), schema.field("counts").type),
            ], schema=schema)
            for digest, grams in zip(digests, sets, strict=True):
                if digest is not None and digest not in gathered:
                    gathered[digest] = grams
                    held += len(grams)
            if held >= COUNTED_AT_ONCE:
                yield repeated()
                gathered, held = {}, 0
    if held:
        yield repeated()


def common_grams(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and the frequency rank of each, from 1.

    Every document is counted, but an n-gram only where it recurs within a task's stretch of input.
    The order that results affects how many pairs meet, never which are found, and the table is bounded.
    """
    counts = cut_lineage(
        described.where("doc_id is null").select(F.inline(F.arrays_zip("grams", "counts")))
        .groupBy("grams").agg(F.sum("counts").alias("n"))
    )
    least, above = 0, 0
    for n, grams in sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True):  # one row per count
        above += grams
        if above > ORDERED:
            least = n
            break
    table = counts.where(F.col("n") > least).toArrow().sort_by([("n", "ascending"), ("grams", "ascending")])
    grams = table.column("grams").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], (order + 1).astype(np.int64)


def prefix_entries(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rarest n-grams of each set, as many as any set similar enough must share one of.

    ``gram``, ``cls``, ``n`` (set size) and ``place`` (the n-gram's position from 0, rarest first).
    """
    known, ranks = common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in slices(batch, "text"):
                rows: list[tuple[np.ndarray, int]] = []
                for grams in shingle_sets(part.column("text")):
                    digest = set_digest(grams) if len(grams) else None
                    if digest is None or digest in seen:
                        continue
                    seen.add(digest)
                    rows.append((grams, digest))
                if not rows:
                    continue
                sizes = np.array([len(g) for g, _ in rows])
                flat = np.concatenate([g for g, _ in rows])
                rank = np.zeros(len(flat), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                    rank = np.where(known[at] == flat, ranks[at], 0)
                owner = np.repeat(np.arange(len(rows)), sizes)
                order = np.lexsort((rank, owner))  # stable, so n-grams of equal rank stay in order of their hash
                place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                first = place < np.repeat(sizes - (4 * sizes + 4) // 5 + 1, sizes)
                digests = np.array([d for _, d in rows], dtype=np.int64)
                columns = [flat[order][first].view(np.int64), digests[owner[first]], sizes[owner[first]].astype(np.int32), place[first].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "cls", "n", "place"])

    return docs.select("text").mapInArrow(run, "gram bigint, cls bigint, n int, place int")


def full_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``cls``, its packed n-grams and their parities, from the document named for each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                # A repeated row brings its set again, or under one key another text than the class has.
                fits = [len(s) > 0 and c not in seen and set_digest(s) == c for s, c in zip(sets, part.column("cls").to_pylist(), strict=True)]
                part, sets = part.filter(pa.array(fits, pa.bool_())), [s for s, fit in zip(sets, fits, strict=True) if fit]
                seen.update(part.column("cls").to_pylist())
                columns = [part.column("cls"), pa.array([pack(s) for s in sets], pa.binary())]
                columns.append(pa.array([parities(s) for s in sets], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=["cls", "grams", "parity"])

    return docs.join(classes, "doc_id").select("text", "cls").mapInArrow(run, "cls bigint, grams binary, parity array<bigint>")


def pack(grams: np.ndarray) -> bytes:
    """The upper 48 bits of each n-gram: full sets are most of what the join stores and moves.

    Two different n-grams of a pair of texts of a thousand words agree in them once in 280 million pairs.
    """
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    six = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (2, 0))).view("<u8").ravel()


def parities(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls in each of 1024 parts, as bits."""
    odd = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def close_suffixes(x: Column, y: Column, n: Column, m: Column) -> Column:
    """Whether the parities allow a link: each part of different parity holds an n-gram of one set only."""
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return 9 * differ <= n + m


def overlapping(pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets ``grams_a``, ``grams_b`` have a Jaccard similarity of 0.8 or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                both = np.sort(np.concatenate([unpack(a), unpack(b)]))
                near.append(9 * int((both[1:] == both[:-1]).sum()) >= 4 * len(both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The links among distinct candidate pairs ``a``, ``b``, ``n_a``, ``n_b``."""

    def with_sets(some: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            some = some.join(sets.select(F.col("cls").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return some

    near = close_suffixes(F.col("parity_a"), F.col("parity_b"), F.col("n_a"), F.col("n_b"))
    close = cut_lineage(with_sets(pairs, "parity").where(near).select("a", "b"))
    return cut_lineage(overlapping(with_sets(close, "grams")))


def may_link(x: Column, y: Column) -> Column:
    """The bounds on length and position for two prefix entries of one n-gram.

    At most the n-grams before the shared one in either set and those from it on can be common.
    """
    n, m = x["n"], y["n"]
    overlap = F.least(x["place"], y["place"]) + F.least(n - x["place"], m - y["place"])
    return (x["cls"] != y["cls"]) & (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (9 * overlap >= 4 * (n + m))


def as_pair(x: Column, y: Column) -> list[Column]:
    first = x["cls"] < y["cls"]
    return [
        F.least(x["cls"], y["cls"]).alias("a"), F.greatest(x["cls"], y["cls"]).alias("b"),
        F.when(first, x["n"]).otherwise(y["n"]).alias("n_a"), F.when(first, y["n"]).otherwise(x["n"]).alias("n_b"),
    ]


def pairs_with_leaders(entries: DataFrame) -> DataFrame:
    """Distinct pairs of each class with the first few classes, in order of a hash, of every n-gram they share."""
    entry = F.struct("cls", "n", "place")
    by_gram = Window.partitionBy("gram").orderBy(F.xxhash64("cls"))
    leaders = (
        entries.withColumn("_rank", F.row_number().over(by_gram)).where(F.col("_rank") <= LEADERS)
        .groupBy("gram").agg(F.collect_list(entry).alias("leaders"))
    )
    met = F.filter("leaders", lambda leader: may_link(F.col("own"), leader))
    return (
        entries.select("gram", entry.alias("own")).join(leaders, "gram")
        .select("own.cls", "own.n", F.transform(met, lambda leader: F.struct(leader["cls"], leader["n"])).alias("met"))
        .where(F.size("met") > 0)
        .groupBy("cls", "n").agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
        .select(F.struct("cls", "n").alias("own"), F.explode("met").alias("leader"))
        .select(*as_pair(F.col("own"), F.col("leader"))).distinct()
    )


def pairs_across(entries: DataFrame) -> DataFrame:
    """Distinct pairs of classes that share an n-gram, are not in one component and pass all bounds.

    In every such pair one class is outside the n-gram's largest component, so the others never meet
    each other.
    """
    largest = entries.groupBy("gram").agg(F.mode("component").alias("_largest"))
    entry = F.struct("cls", "n", "place", "component", "parity").alias
    outside = entries.join(largest, "gram").where("component != _largest").select("gram", entry("x"))
    x, y = F.col("x"), F.col("y")
    met = (x["component"] != y["component"]) & may_link(x, y) & close_suffixes(x["parity"], y["parity"], x["n"], y["n"])
    return outside.join(entries.select("gram", entry("y")), "gram").where(met).select(*as_pair(x, y)).distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest key reachable by links) of every document.

    Words are what lies between white space, with A-Z lower-cased. A document's set holds its distinct
    runs of five words; with fewer words the whole text is one run. Texts that are null or have no word
    have an empty set and link with nothing. Rows with a null key are left out and repeated rows give
    repeated results.
    """
    docs = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    described = cut_lineage(docs.mapInArrow(describe, "doc_id bigint, n int, cls bigint, grams array<bigint>, counts array<int>"))
    members = described.where("doc_id is not null").select("doc_id", "n", "cls")
    entries = cut_lineage(shared_entries(prefix_entries(docs, common_grams(described))))
    classes = members.groupBy("cls").agg(F.min("doc_id").alias("doc_id"))
    active = classes.join(entries.select("cls").distinct(), "cls")
    sets = cut_lineage(full_sets(docs, active))

    tried = cut_lineage(pairs_with_leaders(entries))
    links = verified(tried, sets)
    reached = connected_components(links)

    # Groups of up to LEADERS + 1 classes are done; in others, classes of different components still have to meet.
    labelled = entries.join(reached.withColumnRenamed("node", "cls"), "cls", "left").withColumn(
        "component", F.coalesce("component", "cls")
    )
    open_ = labelled.groupBy("gram").agg(F.count("*").alias("_n"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    rest = cut_lineage(labelled.join(open_.where((F.col("_n") > LEADERS + 1) & (F.col("_low") != F.col("_high"))).select("gram"), "gram"))
    untried = pairs_across(rest.join(sets.select("cls", "parity"), "cls")).join(tried, ["a", "b"], "left_anti").select("a", "b", "n_a", "n_b")
    more = verified(cut_lineage(untried), sets)
    if more.take(1):
        reached = connected_components(links.unionByName(more))

    smallest = (
        classes.join(reached.withColumnRenamed("node", "cls"), "cls", "left")
        .withColumn("component", F.coalesce("component", "cls"))
    )
    component = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = smallest.join(component, "component").select("cls", "component_id")
    return members.join(named, "cls", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def shared_entries(entries: DataFrame) -> DataFrame:
    """The entries, once each, of the n-grams that more than one class has in its prefix."""
    several = Window.partitionBy("gram")
    return (
        entries.withColumn("_low", F.min("cls").over(several)).withColumn("_high", F.max("cls").over(several))
        .where("_low != _high").select("gram", "cls", "n", "place").dropDuplicates(["gram", "cls"])
    )
