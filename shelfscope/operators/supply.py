"""Supply around outlets and homes: rivals nearby, brands they have, and favourites that are hard to find.

Counts within a radius come from ``count_within``; an outlet's rivals are all outlets in reach less those of
its own owner, so neither a crowded market point nor an owner of many outlets is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.activity import outlet_activity_trend
from shelfscope.operators.catalog import owner_portfolio, stocked_brands
from shelfscope.operators.geo import located
from shelfscope.operators.knn import count_within, knn
from shelfscope.operators.recommend import consumers_with_home
from shelfscope.session import cut_lineage

POINT = ["px", "py"]


def each_brand(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Every row once per catalogue brand, with ``brand_id`` and ``brand``; the catalogue travels as one row."""
    catalogue = brands.agg(F.collect_list(F.struct("brand_id", F.col("name").alias("brand"))).alias("_brands"))
    return df.join(F.broadcast(catalogue)).select(*df.columns, F.inline("_brands"))


def rival_counts(owned: DataFrame, stocked: DataFrame, radius_km: float, per: Sequence[str] = ()) -> DataFrame:
    """Outlets of other owners, or of none, within the radius of each outlet in ``owned``, as ``n``.

    ``stocked`` holds the outlets to count, ``owner_id``, ``cx`` and ``cy``, once for each value of the columns
    in ``per``. There is a row for each outlet and value that any outlet in reach has, its own included.
    """
    near = count_within(owned, stocked, radius_km, per=per)
    own = count_within(owned, stocked, radius_km, match=["owner_id"], per=per).withColumnRenamed("n", "_own")
    return owned.join(near, POINT).join(own, [*POINT, "owner_id", *per], "left").withColumn(
        "n", F.col("n") - F.coalesce("_own", F.lit(0))
    ).drop("_own")


def owned_points(outlets: DataFrame) -> DataFrame:
    return located(outlets).where(F.col("owner_id").isNotNull()).select(
        "owner_id", "outlet_id", F.col("latitude").alias("px"), F.col("longitude").alias("py")
    )


def outlet_points(outlets: DataFrame) -> DataFrame:
    return located(outlets).select("outlet_id", "owner_id", F.col("latitude").alias("cx"), F.col("longitude").alias("cy"))


def competitor_gaps(outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Brands that an owned outlet lacks and rivals within the radius stock, with the number of those rivals."""
    links = stocked_brands(outlet_brands, brands).select("outlet_id", "brand_id")
    counts = rival_counts(owned_points(outlets), outlet_points(outlets).join(links, "outlet_id"), radius_km, ["brand_id"])
    gaps = counts.where("n > 0").join(links, ["outlet_id", "brand_id"], "left_anti")
    return gaps.join(brands.select("brand_id", F.col("name").alias("brand")), "brand_id").select(
        "owner_id", "outlet_id", "brand_id", "brand", F.col("n").alias("n_rivals_stocking")
    )


def unmet_demand(
    gazetteer: DataFrame, users: DataFrame, outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Consumers who live in a neighbourhood and favour a brand, against the outlets nearby that stock it."""
    areas = gazetteer.select("area", "neighbourhood", F.col("latitude").alias("px"), F.col("longitude").alias("py"))
    links = stocked_brands(outlet_brands, brands).select("outlet_id", "brand_id")
    supply = count_within(areas, outlet_points(outlets).join(links, "outlet_id"), radius_km, per=["brand_id"])
    demand = consumers_with_home(users).groupBy(
        F.col("home_latitude").alias("px"), F.col("home_longitude").alias("py"), F.col("favourite_drink").alias("brand")
    ).agg(F.count(F.lit(1)).alias("n_consumers"))
    rows = each_brand(areas, brands).join(supply, [*POINT, "brand_id"], "left").join(demand, [*POINT, "brand"], "left")
    counted = rows.withColumns({"n_consumers": F.coalesce("n_consumers", F.lit(0)), "n_outlets": F.coalesce("n", F.lit(0))})
    return counted.select(
        "area", "neighbourhood", "brand_id", "brand", "n_consumers", "n_outlets",
        F.try_divide("n_consumers", "n_outlets").alias("consumers_per_outlet"),
    )


def nearest_favourite(
    users: DataFrame, outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame, materialize: Callable = cut_lineage
) -> DataFrame:
    """The nearest outlet, at any distance, that stocks each consumer's favourite; nulls where none does."""
    fans = consumers_with_home(users).join(brands.select(F.col("name").alias("favourite_drink")).distinct(), "favourite_drink")
    names = stocked_brands(outlet_brands, brands).select("outlet_id", F.col("name").alias("favourite_drink")).distinct()
    nearest = knn(
        fans, outlet_points(outlets).join(names, "outlet_id"), 1, match=["favourite_drink"], materialize=materialize,
        probe_cols=("user_id", "home_latitude", "home_longitude"), candidate_cols=("outlet_id", "cx", "cy"),
    ).select(F.col("pid").alias("user_id"), F.col("cid").alias("outlet_id"), F.col("distance").alias("distance_km"))
    return fans.select("user_id", "favourite_drink").join(nearest, "user_id", "left").select(
        "user_id", "favourite_drink", "outlet_id", "distance_km"
    )


def owner_dashboard(
    outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame, interactions: DataFrame, ratings: DataFrame,
    predicted_stock: DataFrame, radius_km: float = 2.0,
) -> DataFrame:
    """One row per owned outlet: brands, visits, ratings, rivals nearby and the predicted stock condition.

    ``predicted_stock`` has ``outlet_id`` and ``prediction``. The rival count is null without coordinates.
    """
    visits = outlet_activity_trend(interactions).groupBy("outlet_id").agg(
        F.sum("n_patronize").alias("n_patronize"), F.sum("n_accepted").alias("n_accepted")
    )
    rated = ratings.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    rivals = rival_counts(owned_points(outlets), outlet_points(outlets), radius_km).select("outlet_id", F.col("n").alias("n_rivals"))
    rows = owner_portfolio(outlets, outlet_brands, brands)
    for part in (visits, rated, rivals, predicted_stock.select("outlet_id", F.col("prediction").alias("predicted_stock"))):
        rows = rows.join(part, "outlet_id", "left")
    none_is_zero = {c: F.coalesce(c, F.lit(0)) for c in ("n_patronize", "n_accepted", "n_ratings")}
    return rows.withColumns(none_is_zero).select(
        "owner_id", "outlet_id", "name", "brands", "n_brands", "n_patronize", "n_accepted", "n_ratings", "mean_rating",
        "n_rivals", "predicted_stock",
    )
