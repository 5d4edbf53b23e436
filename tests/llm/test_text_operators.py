"""Operators on texts and URLs, against libraries, plain Python and hand-worked rows. All texts are made up for the tests."""

import base64
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import queries
from shelfscope.llm.decontamination import find_leaks
from shelfscope.llm.language_id import fit_language_model, identify_languages
from shelfscope.llm.piece_bpe import decode_pieces, encode_pieces
from shelfscope.llm.quality import fit_quality_model, score_quality
from shelfscope.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from shelfscope.llm.url_filter import filter_urls

TEXT = "doc_id bigint, text string, TEXT_extra string, score string"


def texts(spark, values):
    return spark.createDataFrame([(i, t, "x", "kept?") for i, t in enumerate(values)], TEXT)


def test_url_rules_fit_subdomains_and_the_longest_wins(spark):
    cases = {
        "http://a.EXAMPLE.net/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://a.org?/fr/": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://Ä.org/fr/" + "é" * 5000: ("Ä.org", "/fr/" + "é" * 5000, "org/fr/", "allow"),
    }
    rows = spark.createDataFrame([(u, "old") for u in [*cases, *cases]], "url string, verdict string")
    got = filter_urls(rows, queries.URL_RULES).collect()
    assert len(got) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert filter_urls(rows.limit(0), queries.URL_RULES).count() == 0
    assert {r.verdict for r in filter_urls(rows, [], default="block").collect()} == {"block"}


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    alphabet = "aaab  \n\t\u2581éñ漢😀01-=/<s>\x00\u00a0thein"
    values = ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, 60))) for _ in range(400)]
    values += ["", " ", "  a", "a" * 3000, " " * 900, "<s> no mark </s>", "the same", "the same", None]
    encoded = encode_pieces(texts(spark, values), queries.piece_model(spark))
    rows = {r.doc_id: r for r in decode_pieces(encoded, queries.piece_model(spark)).collect()}
    for i, value in enumerate(values):
        want = library.encode(value or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == want, repr(value)
        assert rows[i].n_tokens == len(want)
        assert rows[i].decoded == library.decode(want)
        assert rows[i].score == "kept?"
    assert encode_pieces(texts(spark, []), queries.piece_model(spark)).count() == 0


def test_leaks_are_found_whole_reordered_and_across_punctuation(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = item.split()
    tests = spark.createDataFrame([(1, item), (2, "far too short"), (3, None), (4, "a b c d e f g h i j")], "item_id bigint, text string")
    values = [
        f"before {item} after",
        " ".join(words[6:]) + " filler words here " + " ".join(words[:6]),
        "One, two!\nThree - four; five. SIX seven eight nine ten eleven twelve",
        " ".join(words[:5]) + " and nothing more",  # five of twelve words
        "twelve eleven ten nine eight seven six five four three two one",
        "far too short", "", None, "pad " * 30_000 + item,
    ]
    got = {r.doc_id: [tuple(x) for x in r.leaks] for r in find_leaks(texts(spark, values), tests).collect()}
    assert got == {0: [(1, 12, 12)], 1: [(1, 12, 12)], 2: [(1, 12, 12)], 5: [(2, 3, 3)], 8: [(1, 12, 12)]} | {i: [] for i in (3, 4, 6, 7)}
    assert all(not r.leaks for r in find_leaks(texts(spark, values), tests.limit(0)).collect())


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    chinese, thai = "北京是中国的首都也是文化中心", "กรุงเทพเป็นเมืองหลวงของไทย"
    items = [(1, chinese), (2, thai), (3, "Who wrote Hamlet?"), (4, "who wrote hamlet"), (5, "首都")]
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    values = [f"他说{chinese}。", f"x {thai}", "Quiz: who wrote\nHamlet", "who wrote", "hamlet who", "我们中国人", "who wrote it, Hamlet"]
    got = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in find_leaks(texts(spark, values).coalesce(1), tests).collect()}
    assert got == {0: [1, 5], 1: [2], 2: [3, 4], 3: [], 4: [], 5: [], 6: []}


def made_up_key() -> bytes:
    """Nested values shaped like an RSA private key; the numbers are random and open nothing."""
    pick = random.Random(1)
    number = lambda n: b"\x02" + bytes([n]) + pick.randbytes(n)
    body = b"\x02\x01\x00" + b"".join(number(30) for _ in range(8))
    return b"\x30\x82" + len(body).to_bytes(2) + body


def test_secrets_follow_the_patterns_and_encoded_ones_must_parse(spark):
    # Every credential here is made up.
    key = base64.b64encode(made_up_key()).decode()
    encode = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{encode({'alg': 'HS256'})}.{encode({'sub': 'nobody'})}.c2lnbmF0dXJl"
    values = [
        'é Token = "abcdefghijkl" x', "password: short", "AKIAABCDEFGHIJKLMN", "AKIASHORT", "0123456789abcdef0", "0123456789ABCDEF0",
        key, key[:60] + "A" * 60, token, f"{encode({'no': 'name'})}.abc.def", "", None, "\u017fecret=abcdefghijklmnop",
        made_up_key().hex(),
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(texts(spark, values)).collect()}
    assert got[0] == [("assign", 2, 23)]
    assert got[2] == [("access", 0, 18)] and got[4] == [("hex", 0, 17)]
    assert got[6] == [("key", 0, len(key))] and got[8] == [("signed_token", 0, len(token))]
    assert ("key", 0, len(values[13])) in got[13] and ("hex", 0, len(values[13])) in got[13]
    assert all(got[i] == [] for i in (1, 3, 5, 7, 9, 10, 11, 12))
    redacted = {r.doc_id: r for r in redact_secrets(texts(spark, values)).collect()}
    assert redacted[0].text == 'é [secret]" x' and redacted[13].text == "[secret]" and redacted[11].text is None
    assert redacted[1].text == values[1] and redacted[0].score == "kept?"


def test_wrapped_keys_are_found_whole_and_end_where_their_length_says():
    # Made-up keys: the numbers in them are random.
    whole = base64.b64encode(made_up_key()).decode()
    opened = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4)
    opened += b"".join(len(x).to_bytes(4) + x for x in (b"p" * 51, b"q" * 137))
    for encoded in (whole, base64.b64encode(opened).decode()):
        lines = re.findall(".{1,64}", encoded)
        for break_ in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t"):
            for padded in (True, False):
                key = break_.join(lines)
                key = key if padded else key.rstrip("=")
                for before, after in (("", ""), (f"-----BEGIN KEY-----{break_}", f"{break_}-----END KEY-----"), ("key: ", f"{break_}Regards{break_}Anna")):
                    found = [x for x in find_secrets(before + key + after) if x[1] == 3]
                    assert found == [(len(before), 3, len(before) + len(key))], (break_, padded, after)
    two = f"MAIN{whole}\n{whole}\nMore"
    assert [x for x in find_secrets(two) if x[1] == 3] == [(4, 3, 4 + len(whole)), (5 + len(whole), 3, 5 + 2 * len(whole))]
    escaped = whole.replace("/", "\\/")
    assert "/" in whole and (0, 3, len(escaped)) in find_secrets(escaped)


def test_hexadecimal_keys_are_found_among_other_digits_wrapped_and_in_mixed_case():
    # A made-up key: the numbers in it are random.
    key = made_up_key().hex()
    keys = lambda text: [(start, end) for start, kind, end in find_secrets(text) if kind == 3]
    half = key[: len(key) // 2].upper() + key[len(key) // 2 :]
    for written in (key, key.upper(), half, *(b.join(re.findall(".{1,60}", key)) for b in ("\n", "\r\n", "\\n", "\n    "))):
        for before, after in (("", ""), ("", "0123abc"), ("30", ""), ("a30", "30"), ("308201", "f"), ("key=", "\nbe well")):
            assert keys(before + written + after) == [(len(before), len(before) + len(written))]
    assert keys(f"{key} {key}") == [(0, len(key)), (len(key) + 1, 2 * len(key) + 1)]
    assert keys(key[:-2]) == [] and keys("30" * 5000) == []


def test_endlessly_nested_token_headers_are_no_secrets():
    header = base64.urlsafe_b64encode(b'{"a":' + b"[" * 200_000).decode().rstrip("=")  # made up for the test
    assert find_secrets(f"{header}.abc.def") == []


def test_secret_shortcuts_change_nothing(spark, small_root):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    for row in spark.read.parquet(f"{small_root}/documents.parquet").collect():
        plain = [(m.start(), 0, m.end()) for m in assign.finditer(row.text) if len(m[1]) >= 12]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", row.text) if len(m[0]) >= 18]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", row.text) if len(m[0]) >= 16]
        assert [s for s in find_secrets(row.text) if s[1] < 3] == sorted(plain)


def test_languages_are_told_apart_on_held_out_documents(spark, root):
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = queries.document_languages(spark, root).join(langs, "doc_id").where("held_out and lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "doc_id", "text", "lang")
    odd = texts(spark, [None, "", "123 !", "the dog and the cat " * 20_000, "und der hund"])
    got = [(r.lang_pred, r.score) for r in identify_languages(odd, model).orderBy("doc_id").collect()]
    assert got[:3] == [("und", 0.0)] * 3 and [lang for lang, _ in got[3:]] == ["en", "de"]
    assert all(0 <= score <= 1 for _, score in got)
    unlabelled = spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string")
    assert fit_language_model(unlabelled, "doc_id", "text", "lang") is None
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}


def test_quality_on_held_out_documents_and_odd_texts(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = queries.document_quality(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    for label in (0, 1):
        assert (scored[scored.quality == label].predicted == label).mean() > 0.9
    model = fit_quality_model(spark.read.parquet(f"{root}/documents.parquet"), labels)
    odd = score_quality(texts(spark, [None, "", "x" * 500_000]), model).orderBy("doc_id").collect()
    assert odd[0].score == odd[1].score and all(0 <= r.score <= 1 for r in odd)
    nothing = fit_quality_model(texts(spark, ["a"]), labels.limit(0))
    assert nothing is None and score_quality(texts(spark, ["a"]), nothing).first().score == 0.5


@pytest.mark.parametrize("job", [queries.document_tokens, queries.document_secrets, queries.judged_urls])
def test_jobs_return_every_row(spark, small_root, job):
    table = "pages" if job is queries.judged_urls else "documents"
    assert job(spark, small_root).count() == spark.read.parquet(f"{small_root}/{table}.parquet").count()
