"""The manifest equals a plain recursive one, and its proofs find changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import manifest as M

FIELDS = ["id", "part", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The last node and, for every leaf, its siblings' digests joined on the way up."""
    members, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for child in run:
                for i in members[child]:
                    proofs[i] += "".join(nodes[c] for c in run if c != child)
        members = [[i for child in run for i in members[child]] for run in runs]
        nodes = [digest("".join(nodes[c] for c in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, upper = tree([lower[g][0] for g in names])
    return sorted(
        ((r[0], leaf(r), lower[g][0], root, digest(lower[g][1][i] + upper[n])) for n, g in enumerate(names) for i, r in enumerate(groups[g])),
        key=repr,
    )


def manifest_rows(df):
    got = M.merkle_manifest(df, "id", "part", FIELDS)
    return sorted((tuple(r) for r in got.select("id", "leaf", "subroot", "root", M.proof_digest(F.col("proof"))).collect()), key=repr)


@pytest.mark.parametrize("levels", [2, 7])
def test_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 3**levels)
    rows = [(i, "busy", f"text {i}\n") for i in range(83)] + [(100 + i, "é" * i, "") for i in range(12)]
    rows += [(200 + i, None, None) for i in range(4)] + [(None, "busy", "x"), (5, "busy", "same id"), (6, "busy", "text 6\n"), (300, "z", "long " * 50_000)]
    df = spark.createDataFrame(rows, "id long, part string, text string").withColumn("tree", F.lit("clash")).repartition(5)
    assert manifest_rows(df) == plain_manifest(rows)


def test_proof_shows_changed_rows(spark):
    df = spark.range(40).select("id", (F.col("id") % 3).cast("string").alias("part"), F.concat(F.lit("t"), "id").alias("text"))
    now = M.field_digest(["id", "part", F.when(F.col("id") == 7, "changed").otherwise(F.col("text"))]).alias("now")
    got = M.merkle_manifest(df, "id", "part", FIELDS, keep=[now])
    bad = got.where(M.fold_proof(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.id for r in bad.collect()] == [7]
    assert got.where(M.fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id long, part string, text string")
    assert manifest_rows(df) == plain_manifest([(1, "a", "x")])
    assert manifest_rows(df.limit(0)) == []
