"""The consumer app's outlet catalogue: brand lists per outlet, owners' portfolios, trending brands
and the brand explorer.

Brand links are joined to the brands table, which is broadcast only after its size is checked;
unknown brand ids drop out in that inner join and repeated links count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.geo import haversine_km
from shelfscope.functions.text import strip_ws
from shelfscope.session import broadcast_if_small

MAX_BROADCAST_BRANDS = 1_000_000


def stocked_brands(outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct (outlet_id, brand_id, name, category) links to existing brands, any stock status."""
    links = outlet_brands.select("outlet_id", "brand_id").distinct()
    known = broadcast_if_small(brands.select("brand_id", "name", "category"), MAX_BROADCAST_BRANDS)
    return links.join(known, "brand_id")


def brand_lists(outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    """Per outlet with at least one existing brand: the sorted brand names and their count."""
    return stocked_brands(outlet_brands, brands).groupBy("outlet_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"), F.count(F.lit(1)).cast("int").alias("n_brands")
    )


def outlet_catalog(outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per outlet with its location, its ``", "``-joined brand names ("" if none) and their count."""
    lists = brand_lists(outlet_brands, brands)
    return outlets.join(lists, "outlet_id", "left").select(
        "outlet_id", "name", "outlet_type", "latitude", "longitude",
        F.coalesce(F.array_join("names", ", "), F.lit("")).alias("brands"),
        F.coalesce(F.col("n_brands"), F.lit(0)).cast("int").alias("n_brands"),
    )


def owner_portfolio(outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    """Every owned outlet with its brand list (the text ``None`` when empty) and brand count."""
    lists = brand_lists(outlet_brands, brands)
    return outlets.where(F.col("owner_id").isNotNull()).join(lists, "outlet_id", "left").select(
        "owner_id", "outlet_id", "name", "outlet_type",
        F.coalesce(F.array_join("names", ", "), F.lit("None")).alias("brands"),
        F.coalesce(F.col("n_brands"), F.lit(0)).cast("int").alias("n_brands"),
    )


def trending_brands(brands: DataFrame, outlet_brands: DataFrame, k: int = 5) -> DataFrame:
    """The k catalogue brands linked to the most distinct outlets, ties by name."""
    counts = stocked_brands(outlet_brands, brands).groupBy("brand_id", "name").agg(
        F.count_distinct("outlet_id").alias("n_outlets")
    )
    top = counts.orderBy(F.desc("n_outlets"), F.asc("name"), F.asc("brand_id")).limit(k)
    w = Window.orderBy(F.desc("n_outlets"), F.asc("name"), F.asc("brand_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "brand_id", "name", "n_outlets")


def explore_brand_outlets(
    outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame, users: DataFrame,
    brand: str = "Coca-Cola", user_id: int = 1,
) -> DataFrame:
    """Outlets stocking the named brand, with the distance (km, 2 decimals) from the user's home.

    The user's home is one row, read once; the outlets are found with a semi join.
    """
    home = users.where(F.col("user_id") == user_id).select("home_latitude", "home_longitude").limit(1).collect()
    lat = home[0]["home_latitude"] if home else None
    lon = home[0]["home_longitude"] if home else None
    wanted = broadcast_if_small(brands.where(F.col("name") == brand).select("brand_id"), MAX_BROADCAST_BRANDS)
    linked = outlet_brands.join(wanted, "brand_id").select("outlet_id")
    chosen = outlets.join(linked, "outlet_id", "left_semi")
    if lat is None or lon is None:
        distance: Column = F.lit(None).cast("double")
    else:
        distance = F.round(haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("latitude"), F.col("longitude")), 2)
    return chosen.select("outlet_id", "name", "outlet_type", "latitude", "longitude", distance.alias("distance_km"))


def outlet_type_code(c: Column) -> Column:
    """Model category of a typed outlet type: hawker, kiosk or the first word; blank means shop."""
    low = F.lower(strip_ws(c))
    first = F.element_at(F.split(low, r"(?U)\s+"), 1)
    return (
        F.when(c.isNull() | (low == ""), F.lit("shop"))
        .when(low.contains("mobile") | low.contains("hawking"), F.lit("hawker"))
        .when(low.contains("kiosk"), F.lit("kiosk"))
        .otherwise(first)
    )


def normalize_outlet_type(outlets: DataFrame) -> DataFrame:
    return outlets.select("outlet_id", "outlet_type", outlet_type_code(F.col("outlet_type")).alias("type_code"))
