"""Very long hosts and words, control characters and tables with hardly a label. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from shelfscope.llm.language_id import fit_language_model, identify_languages
from shelfscope.llm.near_duplicates import near_duplicates
from shelfscope.llm.url_filter import filter_urls


def test_host_with_very_many_labels(spark):
    urls = ["http://" + "a." * 50_000 + "b.com/x", "http://b.com/", "http://xb.com/", "http://b.com./"]
    df = spark.createDataFrame(enumerate(urls), "id long, url string")
    got = {r.id: r.rule for r in filter_urls(df, [("b.com/", "block")]).collect()}
    assert got == {0: "b.com/", 1: "b.com/", 2: None, 3: None}


def test_words_that_differ_far_apart_or_in_control_characters(spark):
    word = [chr(97 + i % 26) for i in range(3000)]
    swapped = word.copy()
    swapped[5], swapped[5 + 1024] = word[5 + 1024], word[5]
    texts = ["".join(word), "".join(swapped), "x\x00y", "x\x01y", "xAy", "xay"]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(df).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}


@pytest.mark.parametrize("texts", [["only one text"], ["one", "two"], ["123", "?"]])
def test_language_model_of_few_texts(spark, texts):
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = fit_language_model(df, "doc_id", "text", "lang")
    assert identify_languages(df, model).count() == len(texts)
