"""Geographic operators: nearest outlets, coverage, competitor neighbours, density and geocoding."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.constants import OUTSIDE_AREA, OUTSIDE_POINT
from shelfscope.functions.geo import haversine_km
from shelfscope.operators.knn import HAVERSINE, KM_PER_DEGREE, PLANAR, knn
from shelfscope.session import broadcast_if_small, cut_lineage


def homes(users: DataFrame) -> DataFrame:
    return users.where(F.col("home_latitude").isNotNull() & F.col("home_longitude").isNotNull())


def located(outlets: DataFrame) -> DataFrame:
    return outlets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def nearest_outlets(
    users: DataFrame, outlets: DataFrame, k: int = 5, materialize: Callable = cut_lineage, within_km: float = math.inf
) -> DataFrame:
    """The k nearest outlets (great-circle) of every user with a home: user_id, rank, outlet_id, distance_km.

    Outlets farther than ``within_km`` are left out, and the search stops there.
    """
    res = knn(
        homes(users), located(outlets), k, metric=HAVERSINE,
        probe_cols=("user_id", "home_latitude", "home_longitude"),
        candidate_cols=("outlet_id", "latitude", "longitude"),
        materialize=materialize, within=within_km,
    )
    return res.select(F.col("pid").alias("user_id"), "rank", F.col("cid").alias("outlet_id"), F.col("distance").alias("distance_km"))


def outlet_coverage(users: DataFrame, outlets: DataFrame, radius_km: float = 2.0, materialize: Callable = cut_lineage) -> DataFrame:
    """Per user with a home: nearest outlet, its distance and whether it is within the radius (inclusive)."""
    first = nearest_outlets(users, outlets, 1, materialize).where(F.col("rank") == 1).drop("rank")
    return (
        homes(users)
        .select("user_id")
        .join(first, "user_id", "left")
        .select(
            "user_id", "outlet_id", "distance_km",
            F.coalesce(F.col("distance_km") <= radius_km, F.lit(False)).alias("within_2km"),
        )
    )


def approx_nearest_outlets(
    users: DataFrame, outlets: DataFrame, k: int = 5, max_error_km: float = 0.01, materialize: Callable = cut_lineage
) -> DataFrame:
    """k near outlets per user with a home, trading a bounded error for fewer distinct probes.

    Homes are snapped to a lattice whose cells have a half-diagonal of at most
    ``max_error_km / 2``, neighbours are found exactly for the snapped points, and the chosen
    outlets are re-ranked by their true distance from the real home. The distance at rank r is
    then at most the exact r-th distance plus ``max_error_km``.
    """
    step = max_error_km / (KM_PER_DEGREE * math.sqrt(2.0))
    snapped = homes(users).select(
        "user_id", "home_latitude", "home_longitude",
        (F.round(F.col("home_latitude") / step) * step).alias("slat"),
        (F.round(F.col("home_longitude") / step) * step).alias("slon"),
    )
    near = knn(
        snapped, located(outlets), k, metric=HAVERSINE,
        probe_cols=("user_id", "slat", "slon"), candidate_cols=("outlet_id", "latitude", "longitude"),
        materialize=materialize,
    ).select(F.col("pid").alias("user_id"), F.col("cid").alias("outlet_id"))
    loc = located(outlets).select("outlet_id", "latitude", "longitude")
    chosen = near.join(snapped.select("user_id", "home_latitude", "home_longitude"), "user_id").join(loc, "outlet_id")
    chosen = chosen.withColumn(
        "distance_km", haversine_km(F.col("home_latitude"), F.col("home_longitude"), F.col("latitude"), F.col("longitude"))
    )
    w = Window.partitionBy("user_id").orderBy("distance_km", "outlet_id")
    return chosen.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "outlet_id", "distance_km")


def competitor_neighbours(survey: DataFrame, k: int = 5, materialize: Callable = cut_lineage) -> DataFrame:
    """The k nearest other surveyed outlets of each outlet in standardised latitude-longitude space.

    One point per serial number (its smallest latitude, then longitude); each coordinate is
    centred and divided by its population deviation (by 1 when that is 0); distance is Euclidean.
    """
    pts = (
        survey.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("sn")
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
        .select("sn", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon"))
    )
    pts = materialize(pts)
    s = pts.agg(F.avg("lat").alias("ml"), F.stddev_pop("lat").alias("sl"), F.avg("lon").alias("mo"), F.stddev_pop("lon").alias("so")).first()
    if s["ml"] is None:
        return survey.sparkSession.createDataFrame([], "sn long, rank int, neighbour_sn long, distance double")
    sl = s["sl"] if s["sl"] else 1.0
    so = s["so"] if s["so"] else 1.0
    z = pts.select("sn", ((F.col("lat") - F.lit(s["ml"])) / F.lit(sl)).alias("zx"), ((F.col("lon") - F.lit(s["mo"])) / F.lit(so)).alias("zy"))
    res = knn(z, z, k, metric=PLANAR, probe_cols=("sn", "zx", "zy"), candidate_cols=("sn", "zx", "zy"),
              exclude_self=True, materialize=materialize)
    return res.select(F.col("pid").alias("sn"), "rank", F.col("cid").alias("neighbour_sn"), "distance")


def outlet_density(survey: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Outlets per map grid cell and stock condition with the cell's mean-coordinate centre."""
    return (
        survey.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(
            F.floor(F.col("latitude") / cell_deg).cast("bigint").alias("cell_lat"),
            F.floor(F.col("longitude") / cell_deg).cast("bigint").alias("cell_lon"),
            "stock_condition",
        )
        .agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("centre_lat"), F.avg("longitude").alias("centre_lon"))
    )


def geocode(df: DataFrame, gazetteer: DataFrame, area: str = "area", neighbourhood: str = "neighbourhood",
            max_gazetteer_rows: int = 1_000_000) -> DataFrame:
    """Add latitude and longitude from the gazetteer (exact area and neighbourhood), the outside point for
    the outside area, null otherwise. The gazetteer is broadcast after a size check."""
    g = gazetteer.select(
        F.col("area").alias("_g_area"), F.col("neighbourhood").alias("_g_nb"),
        F.col("latitude").alias("_g_lat"), F.col("longitude").alias("_g_lon"),
    ).dropDuplicates(["_g_area", "_g_nb"])
    joined = df.join(
        broadcast_if_small(g, max_gazetteer_rows),
        (F.col(area) == F.col("_g_area")) & (F.col(neighbourhood) == F.col("_g_nb")),
        "left",
    )
    outside = F.col(area) == OUTSIDE_AREA
    return joined.withColumns(
        {
            "latitude": F.when(outside, F.lit(OUTSIDE_POINT[0])).otherwise(F.col("_g_lat")),
            "longitude": F.when(outside, F.lit(OUTSIDE_POINT[1])).otherwise(F.col("_g_lon")),
        }
    ).drop("_g_area", "_g_nb", "_g_lat", "_g_lon")


def geocode_signups(forms: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of every consumer or owner sign-up form."""
    signups = forms.where(F.col("kind").isin("consumer_signup", "owner_signup"))
    return geocode(signups, gazetteer).select("submission_id", "latitude", "longitude")
