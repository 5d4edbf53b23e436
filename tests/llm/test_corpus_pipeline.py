"""The corpus pipeline's stages on hand-worked rows. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_good_quality, keep_one_of_near_duplicates


def test_near_duplicates_are_judged_by_row(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [
        (1, text("a")), (1, text("a")),  # a repeated row
        (2, text("b")), (3, text("a") + " more"), (3, text("c")),  # one id: a near copy of 1, and a text of its own
        (4, text("b")), (5, None), (None, text("d")), (None, text("b")),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text("a")), (2, text("b")), (3, text("c")), (5, None), (None, text("d"))], key=str)


def test_repeated_rows_do_not_multiply(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")] * 200, "doc_id bigint, text string")
    assert keep_one_of_near_duplicates(spark, docs, "").count() == 1


def test_columns_named_like_results_survive(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").withColumns({"score": F.lit("mine"), "leaks": F.lit("too")})
    good = keep_good_quality(spark, docs, small_root)
    clean = drop_benchmark_leaks(spark, good, small_root)
    assert good.columns == clean.columns == docs.columns
    assert 0 < clean.count() <= good.count() < docs.count() and clean.select("score", "leaks").distinct().collect() == [("mine", "too")]
