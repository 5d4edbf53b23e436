"""From raw documents to token ids: the stages that a training corpus passes, in order.

Each stage takes the session, the documents its predecessor kept and the folder of the side tables
(``labels``, ``benchmark``). ``run`` writes every stage's result to the shared scratch folder and reads it
back, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.arrow_columns import unused_names
from shelfscope.llm.decontamination import find_leaks
from shelfscope.llm.near_duplicates import near_duplicates
from shelfscope.llm.piece_bpe import encode_pieces
from shelfscope.llm.quality import fit_quality_model, score_quality
from shelfscope.llm.queries import piece_model
from shelfscope.llm.secret_scan import redact_secrets
from shelfscope.session import cut_lineage
from shelfscope.sources.tables import read_table


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but the text, so that no operator overwrites one; the second value names them back."""
    names = {c: "text" if c == "text" else new for c, new in zip(docs.columns, unused_names(docs, len(docs.columns)), strict=True)}
    return docs.select([F.col(f"`{c}`").alias(new) for c, new in names.items()]), [F.col(new).alias(c) for c, new in names.items()]


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on all labelled ones, rates below one half.

    Null and empty texts are rated like any other; repeated rows share their fate.
    """
    model = fit_quality_model(docs, read_table(spark, root, "labels"))
    renamed, columns = set_aside(docs)
    return score_quality(renamed, model).where("predicted = 1").select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    A row is known by its id and text together, so different texts under one id are judged apart, and of a
    repeated row one copy stays.
    """
    (row,) = unused_names(docs, 1)
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, key=row).select(F.col("doc_id").alias(row), "component_id")
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row)).alias("kept")
    kept = groups.distinct().join(rows.select(row, "doc_id").distinct(), row).groupBy("component_id").agg(smallest).select(f"kept.{row}")
    return rows.join(kept, row, "left_semi").dropDuplicates([row, "doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that give away an item of the benchmark; null and empty texts stay."""
    renamed, columns = set_aside(docs)
    return find_leaks(renamed, read_table(spark, root, "benchmark")).where(F.size("leaks") == 0).select(columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring ``n_chars`` up to date; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every text that is left, packed as unsigned 32-bit integers; a null text is encoded as an empty one."""
    return encode_pieces(docs, piece_model(spark), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", blank_secrets),
    ("sentencepiece encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Pass the table ``documents`` through all stages."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
