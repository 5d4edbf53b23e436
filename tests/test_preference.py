"""The preference model holds out each user's latest choice and ranks brands by taste, not only by popularity."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shelfscope.operators.models import model_record
from shelfscope.operators.preference import count_choices, held_out_rank, load_preferences, rank_brands
from shelfscope.plans import models as P
from shelfscope.sources.tables import read_table


def test_held_out_choices_by_hand(spark):
    # Made-up choices: user 1's latest is brand 2 (id 4 breaks the tie), user 2 has only one, brand 9 is unknown.
    rows = [(1, 1, 1, 10), (2, 1, 1, 20), (3, 1, 1, 30), (4, 1, 2, 30), (5, 2, 1, 10), (6, 2, 9, 50), (7, None, 1, 60), (8, 2, 2, None)]
    log = spark.createDataFrame(rows, "interaction_id long, user_id long, brand_id long, t long").select(
        "*", F.timestamp_seconds("t").alias("timestamp"), F.lit("accepted_alternative").alias("action")
    )
    brands = spark.createDataFrame([(1,), (2,)], "brand_id long")
    got = {tuple(r) for r in count_choices(log, brands).collect()}
    assert got == {(1, 1, 3, False), (1, 2, 0, True), (2, 1, 1, False)}


def test_rankings_follow_taste(spark, root):
    ranked = P.consumer_preference_model(spark, root).persist()
    record = model_record(spark, P.model_dir(spark), "consumer_preferences")
    model = load_preferences(spark, json.loads(record.info)["tables"])
    n_brands = read_table(spark, root, "brands").count()
    assert sorted(map(tuple, rank_brands(model).collect())) == sorted(map(tuple, ranked.collect()))
    assert held_out_rank(ranked, model).first().mean_rank < (n_brands + 1) / 2
    fans = model.choices.where("n > 0").select("user_id", "brand_id", F.lit(True).alias("fan"))
    means = ranked.join(fans, ["user_id", "brand_id"], "left").groupBy("brand_id").agg(
        F.avg(F.when(F.col("fan"), F.col("rank"))).alias("fans"), F.avg(F.when(F.col("fan").isNull(), F.col("rank"))).alias("others")
    )
    assert means.where("fans < others").count() > n_brands / 2
