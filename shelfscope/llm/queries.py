"""Jobs that apply each operator to whole tables with production settings.

Every function takes the session and the folder of the tables ``documents``, ``labels``, ``benchmark``,
``pages``, ``conversations`` and ``embeddings``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.chat_format import format_chats
from shelfscope.llm.decontamination import find_leaks
from shelfscope.llm.language_id import fit_language_model, identify_languages
from shelfscope.llm.near_duplicates import near_duplicates
from shelfscope.llm.piece_bpe import decode_pieces, encode_pieces, read_model
from shelfscope.llm.quality import fit_quality_model, score_quality
from shelfscope.llm.secret_scan import PATTERN_KINDS, scan_secrets
from shelfscope.llm.sharding import assign_shards, deal_slots, load_map, slot_sizes, store_map
from shelfscope.llm.url_filter import filter_urls
from shelfscope.llm.vector_duplicates import near_duplicate_vectors
from shelfscope.llm.vector_search import top_k
from shelfscope.session import scratch_dir
from shelfscope.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, which defaults to the setting ``TOKENIZER_DIR``."""
    return read_model(spark, f"file://{folder or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` equal folds, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the host and path of its URL."""
    return filter_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_language_model(docs.where(~held_out), "doc_id", "text", "lang")
    return identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """Render every maximal conversation as one chat text."""
    return format_chats(read_table(spark, root, "conversations"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to shards of near equal bytes through a stored slot map."""
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    path = f"{scratch_dir(spark).rstrip('/')}/slot-maps/{uuid.uuid4().hex}"
    store_map(deal_slots(slot_sizes(docs, "doc_id", F.col("size")), SHARDS), path)
    return assign_shards(docs, load_map(spark, path), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    model = piece_model(spark)
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model, keep=["doc_id"])
    return decode_pieces(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that gives away a benchmark item, with the item and the words it covers."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])
    return leaks.select("doc_id", F.inline("leaks")).withColumn("coverage", F.col("covered") / F.col("words"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and digest the secrets of every document."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    listed = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    base = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in PATTERN_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of equal labels that are linked by a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
