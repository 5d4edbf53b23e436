"""Consumer-app jobs agree with their SQL statements; hand-worked recommendation and type cases."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shelfscope.operators import catalog, recommend
from shelfscope.plans import app as A

PAIRS = [
    (A.outlet_catalog, A.OUTLET_CATALOG_SQL),
    (A.owner_portfolio, A.OWNER_PORTFOLIO_SQL),
    (A.trending_brands, A.TRENDING_BRANDS_SQL),
    (A.explore_brand_outlets, A.EXPLORE_BRAND_OUTLETS_SQL),
    (A.normalize_outlet_type, A.NORMALIZE_OUTLET_TYPE_SQL),
    (A.consumer_recommendations, A.CONSUMER_RECOMMENDATIONS_SQL),
    (A.interaction_double_taps, A.INTERACTION_DOUBLE_TAPS_SQL),
    (A.outlet_rating_summary, A.OUTLET_RATING_SUMMARY_SQL),
    (A.outlet_activity_trend, A.OUTLET_ACTIVITY_TREND_SQL),
    (A.brand_switching, A.BRAND_SWITCHING_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_outlet_type_codes(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["kiosk (hawking)", "Kiosk", "Open Market Stall", None, "  ", "SHOP ", "Mobile seller"]], "t string"
    )
    got = [r[0] for r in df.select(catalog.outlet_type_code(F.col("t"))).collect()]
    assert got == ["hawker", "kiosk", "open", "shop", "shop", "shop", "hawker"]


def _app(spark, stocked):
    # Made-up brands, consumers and one outlet for the recommendation rules.
    brands = spark.createDataFrame(
        [(1, "Pepsi", "cola"), (2, "RC Cola", "cola"), (3, "Fanta", "fruit soda"), (4, "Bigi", "other")],
        "brand_id long, name string, category string",
    )
    users = spark.createDataFrame(
        [(10, "consumer", "Pepsi", 0.0, 0.0), (11, "consumer", "Pepsi", 5.0, 5.0), (12, "consumer", "Unknown Fizz", 0.0, 0.0)],
        "user_id long, role string, favourite_drink string, home_latitude double, home_longitude double",
    )
    outlets = spark.createDataFrame([(100, 0.001, 0.0)], "outlet_id long, latitude double, longitude double")
    links = spark.createDataFrame([(100, b, "Well stocked") for b in stocked], "outlet_id long, brand_id long, stock_status string")
    return users, outlets, links, brands


def _recs(spark, stocked):
    users, outlets, links, brands = _app(spark, stocked)
    rows = recommend.consumer_recommendations(users, outlets, links, brands).collect()
    return {(r.user_id, r.status, r.brand) for r in rows}


def test_same_category_alternative(spark):
    got = _recs(spark, [2, 3])
    assert (10, "alternative", "RC Cola") in got and (10, "alternative", "Fanta") not in got
    assert (11, "too_far", None) in got and (12, "none", None) in got


def test_all_stocked_when_no_category_match(spark):
    got = _recs(spark, [4, 3, 3])
    assert {(u, s, b) for u, s, b in got if u == 10} == {(10, "alternative", "Bigi"), (10, "alternative", "Fanta")}


def test_available_and_empty_outlet(spark):
    assert (10, "available", "Pepsi") in _recs(spark, [1, 2])
    assert (10, "none", None) in _recs(spark, [])


def test_double_tap_runs(spark):
    from shelfscope.operators.activity import interaction_double_taps

    # Made-up taps: 1-2-3 form one run (gaps 3 s, 4 s), 4 comes 10 s later, 5 is another outlet.
    rows = [(1, 7, 9, "patronize", None, 0), (2, 7, 9, "patronize", None, 3), (3, 7, 9, "patronize", None, 7),
            (4, 7, 9, "patronize", None, 17), (5, 7, 8, "patronize", None, 18)]
    df = spark.createDataFrame(rows, "interaction_id long, user_id long, outlet_id long, action string, brand_id long, t long")
    df = df.withColumn("timestamp", F.timestamp_seconds("t"))
    got = {(r.interaction_id, r.repeat_of, r.seconds_after) for r in interaction_double_taps(df).collect()}
    assert got == {(2, 1, 3.0), (3, 1, 7.0)}


def test_weekly_activity_and_switches_by_hand(spark):
    from shelfscope.operators.activity import brand_switching, outlet_activity_trend

    # Made-up taps: 2 and 3 repeat 1 within 5 s of each other, 4 is a new visit, 5 falls in the next week.
    monday = 1_704_067_200  # 2024-01-01 UTC
    taps = [(1, 7, 9, "patronize", None, 0), (2, 7, 9, "patronize", None, 5), (3, 7, 9, "patronize", None, 9),
            (4, 7, 9, "patronize", None, 15), (5, 7, 9, "patronize", None, 7 * 86400), (6, None, 9, "patronize", None, 0),
            (7, 7, None, "accepted_alternative", 2, 0), (8, 7, 9, "accepted_alternative", 2, 1), (9, 7, 9, "accepted_alternative", 1, 2),
            (10, 8, 9, "accepted_alternative", 3, 3), (11, 7, 9, "rarely view", None, 3)]
    log = spark.createDataFrame(taps, "interaction_id long, user_id long, outlet_id long, action string, brand_id long, t long")
    log = log.withColumn("timestamp", F.timestamp_seconds(F.col("t") + monday))
    weeks = {(r.outlet_id, str(r.week_start), r.n_patronize, r.n_accepted) for r in outlet_activity_trend(log).collect()}
    assert weeks == {(9, "2024-01-01", 3, 3), (9, "2024-01-08", 1, 0)}
    users = spark.createDataFrame([(7, "consumer", " pepsi"), (8, "consumer", "PEPSI"), (9, "owner", None)], "user_id long, role string, favourite_drink string")
    brands = spark.createDataFrame([(1, "Pepsi"), (2, "Fanta"), (3, "Teem")], "brand_id long, name string")
    got = {tuple(r) for r in brand_switching(log, users, brands).collect()}
    assert got == {(7, "pepsi", 2, "Fanta", 2, 1), (8, "pepsi", 3, "Teem", 1, 2)}
