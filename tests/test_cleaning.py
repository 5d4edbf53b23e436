"""Survey-export cleaning: agreement with SQL statements and hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.text import normalize_name, title_case
from shelfscope.sources.survey_files import CLEAN_SCHEMA, read_clean_csv, read_export_csv, write_clean_survey


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_name(spark):
    got = _one(spark, normalize_name, ["In refridgerator/cooler", "PET bottle (50cl/1L)", "Coca-Cola",
                                       "Type of Product (Combined Response)", " a__b_ "])
    assert got == ["In_Refrigerator/Cooler", "PET_Bottle_(50cl/1L)", "Coca_Cola", "Type_Of_Product_(Combined_Response)", "A__B"]


def test_title_case_matches_python_on_ascii(spark):
    words = ["7up", "coca-cola", "all equal", "Kiosk (hawking)", "rc COLA", "", "x1y", "\tpadded "]
    assert _one(spark, title_case, words) == [w.title() for w in words]


def test_clean_csv_round_trip(spark, small_root, tmp_path):
    survey = spark.read.parquet(f"{small_root}/outlet_survey.parquet")
    write_clean_survey(survey, str(tmp_path / "clean"), "csv")
    back = read_clean_csv(spark, str(tmp_path / "clean"))
    some = ["sn", "latitude", "type_of_outlet", "coca_cola", "can_33cl", "stock_condition"]
    assert back.columns == survey.columns
    assert sorted(map(repr, back.select(some).collect())) == sorted(map(repr, survey.select(some).collect()))


def test_csv_headers_are_per_file(spark, tmp_path):
    # Made-up exports whose headers differ.
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f"banner,,\n{name}1,{name}2,{name}3\n1,2,3\n4,5,6\n")
    lines = read_export_csv(spark, str(tmp_path), n_fields=3)
    assert {r.c01 for r in lines.where("line_no = 2").collect()} == {"a1", "b1"} and lines.count() == 6


def test_coerce_indicators(spark):
    from shelfscope.operators.features import coerce_indicators

    df = spark.createDataFrame([("1",), ("1.9",), ("x",), (None,), ("2",)], "f string")
    assert [r.f for r in coerce_indicators(df, ["f"]).collect()] == [1, 1, 0, 0, 2]


def test_clean_csv_keeps_texts(spark, tmp_path):
    # Made-up survey rows with texts that CSV has to quote.
    texts = ['Shop, "corner"', "two\r\nlines", " padded ", "\tKiosk", "N/A", "-", "", None, 'é"', "a\\b", "cr\ronly"]
    rows = [(i, 6.5 if i else float("nan"), None, t, i % 3 or None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "sn long, latitude double, longitude double, type_of_outlet string, pepsi int")
    rest = {c: F.lit(None).cast(t) for c, t in CLEAN_SCHEMA.items() if c not in df.columns}
    full = df.withColumns(rest)
    write_clean_survey(full.select(*reversed(full.columns)), str(tmp_path / "odd"), "csv")
    back = read_clean_csv(spark, str(tmp_path / "odd"))
    assert dict(back.dtypes) == CLEAN_SCHEMA and back.columns == list(CLEAN_SCHEMA)
    got = [(r.sn, r.latitude, r.type_of_outlet, r.pepsi, r.teem) for r in back.orderBy("sn").collect()]
    assert got == [(i, 6.5 if i else None, None if t in ("N/A", "") else t, i % 3, 0) for i, t in enumerate(texts)]
