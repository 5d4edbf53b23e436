"""Geographic jobs over the app tables and the survey, taking ``(spark, root)``.

The ``*_SQL`` constants state the exact results by comparing every pair (DuckDB dialect); they
are for checking on small tables, while the Spark jobs use the grid kNN join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import geo
from shelfscope.sources.tables import read_table


def nearest_outlets(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest app outlets of every user with a home."""
    return geo.nearest_outlets(read_table(spark, root, "users"), read_table(spark, root, "outlets"), 5)


def approx_nearest_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Five near app outlets per user with a home, within 0.01 km of the exact distances."""
    return geo.approx_nearest_outlets(read_table(spark, root, "users"), read_table(spark, root, "outlets"), 5)


def outlet_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Nearest app outlet of every user with a home, and whether it lies within 2 km."""
    return geo.outlet_coverage(read_table(spark, root, "users"), read_table(spark, root, "outlets"), 2.0)


def competitor_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other surveyed outlets in standardised coordinates."""
    return geo.competitor_neighbours(read_table(spark, root, "outlet_survey"), 5)


def outlet_density(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed outlets per 0.01-degree cell and stock condition, with cell centres."""
    return geo.outlet_density(read_table(spark, root, "outlet_survey"), 0.01)


def geocode_signups(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every sign-up form from the gazetteer."""
    return geo.geocode_signups(read_table(spark, root, "form_submissions"), read_table(spark, root, "gazetteer"))


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"least(greatest(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2), 0e0), 1e0)"
    )
    return f"6371e0 * 2 * atan2(sqrt({a}), sqrt(1 - {a}))"


_PAIRS = f"""
u AS (SELECT user_id, home_latitude AS ulat, home_longitude AS ulon FROM users
      WHERE home_latitude IS NOT NULL AND home_longitude IS NOT NULL),
o AS (SELECT outlet_id, latitude, longitude FROM outlets WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT user_id, outlet_id, {_hav("ulat", "ulon", "latitude", "longitude")} AS distance_km FROM u, o),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, outlet_id) AS rank FROM p)
"""

NEAREST_OUTLETS_SQL = f"""
WITH {_PAIRS}
SELECT user_id, rank::INT AS rank, outlet_id, distance_km FROM r WHERE rank <= 5
"""

OUTLET_COVERAGE_SQL = f"""
WITH {_PAIRS}
SELECT u.user_id, r.outlet_id, r.distance_km, coalesce(r.distance_km <= 2.0, false) AS within_2km
FROM u LEFT JOIN r ON r.user_id = u.user_id AND r.rank = 1
"""

COMPETITOR_NEIGHBOURS_SQL = """
WITH pts AS (SELECT sn, latitude, longitude,
                    row_number() OVER (PARTITION BY sn ORDER BY latitude, longitude) AS k FROM outlet_survey
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
xy AS (SELECT sn, latitude AS lat, longitude AS lon FROM pts WHERE k = 1),
s AS (SELECT avg(lat) AS ml, coalesce(nullif(stddev_pop(lat), 0), 1) AS sl,
             avg(lon) AS mo, coalesce(nullif(stddev_pop(lon), 0), 1) AS so FROM xy),
z AS (SELECT sn, (lat - ml) / sl AS zx, (lon - mo) / so AS zy FROM xy, s),
d AS (SELECT a.sn, b.sn AS neighbour_sn, sqrt(pow(a.zx - b.zx, 2) + pow(a.zy - b.zy, 2)) AS distance
      FROM z a JOIN z b ON a.sn <> b.sn),
r AS (SELECT *, row_number() OVER (PARTITION BY sn ORDER BY distance, neighbour_sn) AS rank FROM d)
SELECT sn, rank::INT AS rank, neighbour_sn, distance FROM r WHERE rank <= 5
"""

OUTLET_DENSITY_SQL = """
SELECT floor(latitude / 0.01e0)::BIGINT AS cell_lat, floor(longitude / 0.01e0)::BIGINT AS cell_lon, stock_condition,
       count(*)::BIGINT AS n, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon
FROM outlet_survey WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""

GEOCODE_SIGNUPS_SQL = """
SELECT f.submission_id,
       CASE WHEN f.area = 'Outside Lagos' THEN 5.0e0 ELSE g.latitude END AS latitude,
       CASE WHEN f.area = 'Outside Lagos' THEN 3.5e0 ELSE g.longitude END AS longitude
FROM form_submissions f
LEFT JOIN (SELECT DISTINCT area, neighbourhood, latitude, longitude FROM gazetteer) g
  ON g.area = f.area AND g.neighbourhood = f.neighbourhood
WHERE f.kind IN ('consumer_signup', 'owner_signup')
"""
