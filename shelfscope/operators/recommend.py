"""Recommendations for app consumers: match each consumer to the nearest outlet within reach, then
say whether their favourite drink is there or which stocked brands to offer instead.

All consumers are handled in one plan: the nearest-outlet kNN join, then a join of each match to
the outlet's stocked-brand array (one row per outlet, broadcast after a size check so a busy
outlet matched by many consumers causes no skewed shuffle), then array filters per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.catalog import MAX_BROADCAST_BRANDS, stocked_brands
from shelfscope.operators.geo import nearest_outlets
from shelfscope.session import broadcast_if_small, cut_lineage


def consumers_with_home(users: DataFrame) -> DataFrame:
    return users.where(
        (F.col("role") == "consumer") & F.col("home_latitude").isNotNull() & F.col("home_longitude").isNotNull()
    )


def consumer_matches(users: DataFrame, outlets: DataFrame, radius_km: float = 2.0, materialize: Callable = cut_lineage) -> DataFrame:
    """Per consumer with a home: the nearest outlet and its distance, null unless within the radius."""
    consumers = consumers_with_home(users)
    nearest = nearest_outlets(consumers, outlets, 1, materialize, within_km=radius_km)
    return consumers.select("user_id").join(nearest.drop("rank"), "user_id", "left")


def consumer_recommendations(
    users: DataFrame,
    outlets: DataFrame,
    outlet_brands: DataFrame,
    brands: DataFrame,
    radius_km: float = 2.0,
    materialize: Callable = cut_lineage,
    max_broadcast_outlets: int = 5_000_000,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Rows per consumer with a home: user_id, outlet_id, distance_km, status, brand.

    status is ``too_far`` (no outlet within reach), ``none`` (no known favourite or an empty
    outlet), ``available`` (the favourite is stocked) or ``alternative`` (one row per stocked
    brand of the favourite's category, or per stocked brand when none shares it). ``matches`` takes a result
    of ``consumer_matches`` that is there already.
    """
    if matches is None:
        matches = consumer_matches(users, outlets, radius_km, materialize)
    shelf = stocked_brands(outlet_brands, brands).groupBy("outlet_id").agg(
        F.collect_list(F.struct("brand_id", "name", "category")).alias("stocked")
    )
    known = broadcast_if_small(
        brands.groupBy("name").agg(F.min_by(F.struct("brand_id", "category"), F.col("brand_id")).alias("fav")),
        MAX_BROADCAST_BRANDS,
    )
    fav = consumers_with_home(users).select("user_id", "favourite_drink").join(
        known, F.col("favourite_drink") == F.col("name"), "left"
    ).select("user_id", F.col("fav.brand_id").alias("fav_id"), F.col("fav.category").alias("fav_cat"), F.col("name").alias("fav_name"))
    rows = matches.join(fav, "user_id", "left").join(broadcast_if_small(shelf, max_broadcast_outlets), "outlet_id", "left")

    stocked = F.coalesce(F.col("stocked"), F.array())
    has_fav = F.exists(stocked, lambda s: s["brand_id"] == F.col("fav_id"))
    same_cat = F.filter(stocked, lambda s: s["category"] == F.col("fav_cat"))
    offers = F.when(F.size(same_cat) > 0, same_cat).otherwise(stocked)
    offer_names = F.array_distinct(F.transform(offers, lambda s: s["name"]))
    status = (
        F.when(F.col("outlet_id").isNull(), F.lit("too_far"))
        .when(F.col("fav_id").isNull() | (F.size(stocked) == 0), F.lit("none"))
        .when(has_fav, F.lit("available"))
        .otherwise(F.lit("alternative"))
    )
    names = (
        F.when(status == "available", F.array(F.col("fav_name")))
        .when(status == "alternative", offer_names)
        .otherwise(F.array(F.lit(None).cast("string")))
    )
    return rows.select("user_id", "outlet_id", "distance_km", status.alias("status"), F.explode(names).alias("brand"))
