"""Brand preferences of consumers, learned from the alternatives they accepted.

The model is a Dirichlet-multinomial: a consumer's own choices, blended with the choices of all consumers as
if they had made ``prior_weight`` more of them. Fitting takes two aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PRIOR_WEIGHT = 5.0


@dataclass
class BrandPreferences:
    """Learned ``choices`` per user and brand, and each brand's ``shares`` of the choices of all users."""

    choices: DataFrame
    shares: DataFrame


def count_choices(interactions: DataFrame, brands: DataFrame) -> DataFrame:
    """Per user and brand: ``n`` choices to learn from, and whether the user's held-out choice is of this brand.

    Held out is the latest choice (of equally late ones the highest id) of each user with two or more.
    """
    accepted = interactions.where(
        (F.col("action") == "accepted_alternative") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    ).join(brands.select("brand_id"), "brand_id", "left_semi")
    counted = accepted.groupBy("user_id", "brand_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("timestamp", "interaction_id")).alias("_last")
    )
    own = Window.partitionBy("user_id")
    held_out = (F.sum("n").over(own) > 1) & (F.col("_last") == F.max("_last").over(own))
    return counted.withColumn("held_out", held_out).select(
        "user_id", "brand_id", (F.col("n") - F.col("held_out").cast("int")).alias("n"), "held_out"
    )


def brand_shares(choices: DataFrame, brands: DataFrame) -> DataFrame:
    """Each catalogue brand's share of all learned choices, one added to each count: ``brand_id``, ``share``."""
    totals = choices.groupBy("brand_id").agg(F.sum("n").alias("n"))
    counts = brands.select("brand_id").join(totals, "brand_id", "left").select(
        "brand_id", (F.coalesce("n", F.lit(0)) + 1).alias("n")
    )
    return counts.join(F.broadcast(counts.agg(F.sum("n").alias("_all")))).select("brand_id", (F.col("n") / F.col("_all")).alias("share"))


def load_preferences(spark: SparkSession, path: str) -> BrandPreferences:
    """A model stored by ``fit_preferences``."""
    return BrandPreferences(spark.read.parquet(f"{path}/choices"), spark.read.parquet(f"{path}/shares"))


def fit_preferences(interactions: DataFrame, brands: DataFrame, path: str) -> BrandPreferences:
    """Learn from all choices but the held-out ones, and store the model as two tables in the new folder ``path``."""
    count_choices(interactions, brands).write.parquet(f"{path}/choices")
    choices = interactions.sparkSession.read.parquet(f"{path}/choices")
    brand_shares(choices, brands).write.parquet(f"{path}/shares")
    return load_preferences(interactions.sparkSession, path)


def rank_brands(model: BrandPreferences, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """All brands, best first, for every user with a learned choice: ``user_id``, ``rank``, ``brand_id``, ``score``.

    Equal scores rank by brand id. The catalogue's shares travel to the users as one row.
    """
    own = model.choices.where("n > 0").groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("brand_id", "n"))).alias("_own"), F.sum("n").alias("_all")
    )
    catalogue = model.shares.agg(F.collect_list(F.struct("brand_id", "share")).alias("_brands"))
    chosen = F.coalesce(F.try_element_at("_own", F.col("brand_id")), F.lit(0))
    scored = own.join(F.broadcast(catalogue)).select("user_id", "_own", "_all", F.inline("_brands")).select(
        "user_id", "brand_id", ((chosen + prior_weight * F.col("share")) / (F.col("_all") + prior_weight)).alias("score")
    )
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "brand_id")
    return scored.select("user_id", F.row_number().over(best_first).cast("int").alias("rank"), "brand_id", "score")


def held_out_rank(ranked: DataFrame, model: BrandPreferences) -> DataFrame:
    """The report of a model: how many choices were held out, and the mean rank of their brands."""
    return ranked.join(model.choices.where("held_out").select("user_id", "brand_id"), ["user_id", "brand_id"]).agg(
        F.count(F.lit(1)).alias("n_held_out"), F.avg("rank").alias("mean_rank")
    )
